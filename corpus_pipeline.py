"""From raw documents to packed training sequences, in five stages.

Each stage gets the documents that the stage before it kept, as a table written to the
shared folder, so that a lost executor costs at most one stage's work.

Null and empty texts fail the quality rules, so later stages see none of a whole run. Rows
that repeat a document are judged alike, and stay or go together. Further columns pass
through all stages but the last, whatever their names. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm import jaccard, mixing, packing, quality, queries, secrets, tokens
from lodestone.llm.common import checkpointed, fresh_name, join_by_size
from lodestone.session import new_run_dir
from lodestone.sources.tables import read_table


def keep_good_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality.judge_quality(docs, queries.trusted_documents(spark, sf_dir))
    return judged.where("quality.kept").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class whose sets of five-word shingles overlap by 80%."""
    classes = jaccard.similar_documents(docs)
    return join_by_size(docs, checkpointed(classes.where("doc_id = component_id").select("doc_id")), "doc_id", "left_semi")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by its kind in brackets. A text's length in characters follows."""
    spans = fresh_name(docs, "found")
    found = secrets.scan(docs.select("doc_id", "text"), new_run_dir(spark, "secret-ledger")).where("size(found) > 0")
    marked = join_by_size(docs, checkpointed(found.select("doc_id", F.col("found").alias(spans)).distinct()), "doc_id", "left")
    marked = marked.withColumn("text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(
        secrets.redacted(F.col("text"), F.col(spans))))
    return marked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources have their target shares.

    Where the mixture takes part of a document, a hash of its id decides, with that chance.
    """
    taken = mixing.mix_sources(docs, queries.source_weights)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    times, copy = fresh_name(docs, "copies"), fresh_name(docs, "copy")
    copies = F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + chance).cast("int")
    copies = taken.select("doc_id", copies.alias(times)).groupBy("doc_id").agg(F.max(times).alias(times))
    copies = checkpointed(copies.where(F.col(times) > 0))
    return join_by_size(docs, copies, "doc_id").withColumn(copy, F.explode(F.sequence(F.lit(1), times))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 ids."""
    return packing.pack_documents(docs, tokens.tokenizer_path("byte_bpe_50k.json"))


STAGES = [("quality rules", keep_good_language), ("near copies", keep_one_of_near_copies), ("secrets", redact_secrets),
          ("source mixture", mix_sources), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        out = new_run_dir(spark, f"pipeline-{number}")
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
