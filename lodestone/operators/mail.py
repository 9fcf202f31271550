"""Mail archive jobs: body extraction, visible text and labelled mail tables.

Messages are parsed in Arrow batches by pandas UDFs; the joins and filters
around them stay in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.functions.mail import mail_body_udf, mail_text_udf, visible_text_udf


def extract_mail_body(mails: DataFrame, content_col: str = "content", keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """(file_name, body): the decoded body, null for non-text messages or unknown charsets."""
    return mails.select(*keep, mail_body_udf(F.col(content_col)).alias("body"))


def html_to_text(bodies: DataFrame, body_col: str = "body", keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """(file_name, text): the visible text of each body; null becomes ''."""
    return bodies.select(*keep, visible_text_udf(F.col(body_col)).alias("text"))


def mail_texts(mails: DataFrame, content_col: str = "content", keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Body extraction and markup stripping fused into one Python pass per batch."""
    return mails.select(*keep, mail_text_udf(F.col(content_col)).alias("text"))


def drop_empty_text(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows whose text is not the empty string."""
    return texts.where(F.col(text_col) != "")


def load_labelled_mail(manifest: DataFrame, mails: DataFrame) -> DataFrame:
    """(label double, file_name, text) for each manifest row whose file exists and has text.

    The archive side is reduced to (file_name, text) before the join, so the
    raw bytes never cross a shuffle; repeated manifest rows stay repeated.
    """
    texts = drop_empty_text(mail_texts(mails.select("file_name", "content")))
    return (manifest.select(F.col("label").cast("double").alias("label"), "file_name")
            .join(texts, "file_name", "inner")
            .select("label", "file_name", "text"))
