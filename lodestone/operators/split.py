"""Hash-based train/test split of DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.functions.split import DEFAULT_SEED, is_train


def split_by_key(df: DataFrame, key: Column, share: float, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(train, test): rows whose key bucket is below ``share`` train. Both sides are
    plain filters over the same input, so neither needs a shuffle or a cache."""
    flag = is_train(key, share, seed)
    return df.where(flag), df.where(~flag)


def assign_sides(df: DataFrame, tbl: str, key: Column, share: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """(tbl, row_key, side) for every row, repeats kept."""
    return df.select(F.lit(tbl).alias("tbl"), key.cast("string").alias("row_key"),
                     F.when(is_train(key, share, seed), "train").otherwise("test").alias("side"))


def split_random(df: DataFrame, share: float, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(train, test) by ``randomSplit`` for tables without a key. Unlike the key
    hash, which rows land where depends on the input partitioning."""
    train, test = df.randomSplit([share, 1.0 - share], seed)
    return train, test
