"""Feature and split queries over ``cover_samples``, ``passages``, ``rating_lines`` and ``mail_index``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators import features, recommend, split
from lodestone.sources.tables import read_table

COVER_FEATURES = tuple(f"f{i}" for i in range(54))
SOIL_INDICATORS = tuple(f"f{i}" for i in range(14, 54))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """(sample_id, features, label) with the 54 cover features as one vector."""
    cover = read_table(spark, folder, "cover_samples")
    out = features.assemble_features(cover, COVER_FEATURES, keep=("sample_id", "label"))
    return out.select("sample_id", "features", "label")


def decode_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """(sample_id, soil): the position of the first set soil indicator."""
    cover = read_table(spark, folder, "cover_samples")
    return cover.select("sample_id", features.decode_one_hot_columns(SOIL_INDICATORS).alias("soil"))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """(tbl, row_key, side) for the four keyed training tables with their job shares."""
    passages = read_table(spark, folder, "passages")
    cover = read_table(spark, folder, "cover_samples")
    mail = read_table(spark, folder, "mail_index")
    ratings = recommend.parse_ratings(read_table(spark, folder, "rating_lines"))
    parts = [split.assign_sides(passages, "passages", F.col("passage"), 0.75),
             split.assign_sides(cover, "cover_samples", F.col("sample_id"), 0.8),
             split.assign_sides(ratings, "rating_lines", recommend.rating_key(ratings), 0.9),
             split.assign_sides(mail, "mail_index", F.col("file_name"), 0.75)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Expected-result SQL (DuckDB).
ASSEMBLE_FEATURES_SQL = (
    "SELECT sample_id, [" + ", ".join(f"f{i}" for i in range(54)) + "]::DOUBLE[] AS features, label "
    "FROM cover_samples WHERE " + " AND ".join(f"f{i} IS NOT NULL" for i in range(54)))
_SOIL = "[" + ", ".join(f"f{i}" for i in range(14, 54)) + "]"
DECODE_ONE_HOT_SQL = f"""
SELECT sample_id, CASE WHEN list_count({_SOIL}) < 40 THEN NULL
                       WHEN list_position(list_transform({_SOIL}, lambda x: x <> 0), true) IS NULL THEN NULL
                       ELSE (list_position(list_transform({_SOIL}, lambda x: x <> 0), true) - 1)::DOUBLE END AS soil
FROM cover_samples
"""
def _bucket(key: str) -> str:
    return f"(('0x' || substr(md5('1234:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT % 10000)"


TRAIN_TEST_SPLIT_SQL = f"""
SELECT 'passages' AS tbl, passage AS row_key, CASE WHEN {_bucket('passage')} < 7500 THEN 'train' ELSE 'test' END AS side FROM passages
UNION ALL
SELECT 'cover_samples', CAST(sample_id AS VARCHAR), CASE WHEN {_bucket('sample_id')} < 8000 THEN 'train' ELSE 'test' END FROM cover_samples
UNION ALL
SELECT 'rating_lines', k, CASE WHEN {_bucket('k')} < 9000 THEN 'train' ELSE 'test' END
FROM (SELECT f[1] || ':' || f[2] AS k FROM (SELECT string_split(regexp_replace(line, '(::)+$', ''), '::') AS f FROM rating_lines))
UNION ALL
SELECT 'mail_index', file_name, CASE WHEN {_bucket('file_name')} < 7500 THEN 'train' ELSE 'test' END FROM mail_index
"""
