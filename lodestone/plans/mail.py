"""Mail archive queries over ``mail_files`` (file_name, content) and ``mail_index`` (label, file_name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestone.operators import mail
from lodestone.session import ship_package
from lodestone.sources.tables import read_table


def _files(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, folder, "mail_files")


def extract_mail_body(spark: SparkSession, folder: str) -> DataFrame:
    return mail.extract_mail_body(_files(spark, folder))


def html_to_text(spark: SparkSession, folder: str) -> DataFrame:
    return mail.html_to_text(mail.extract_mail_body(_files(spark, folder)))


def drop_empty_text(spark: SparkSession, folder: str) -> DataFrame:
    return mail.drop_empty_text(mail.mail_texts(_files(spark, folder)))


def load_labelled_mail(spark: SparkSession, folder: str) -> DataFrame:
    return mail.load_labelled_mail(read_table(spark, folder, "mail_index"), _files(spark, folder))
