"""Places and running totals of rows in sorted groups, however large a group is."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.llm.common import checkpointed


def in_ranges(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` dealt to ranges of ``group`` and ``order`` and written, with the range's number as ``part``.

    A large group spans several ranges, so no task has to hold it.
    """
    dealt = rows.repartitionByRange(group, *order)
    return checkpointed(dealt.select("*", F.spark_partition_id().alias("part")))


def running_totals(rows: DataFrame, group: str, order: Sequence[str], values: dict[str, Column],
                   total: Callable[[Column], Column] = F.sum,
                   add: Callable[[Column, Column], Column] = lambda a, b: a + b) -> DataFrame:
    """Add the total of each value over the rows of the same group up to and including the row.

    ``rows`` come from ``in_ranges``. Each range is totalled by itself. What earlier ranges
    hold of a group then comes from a table with at most two rows a range, which is
    broadcast. Rows equal in ``order`` count one after the other. Null is a group of its own.
    """
    within = Window.partitionBy("part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.select("*", *[total(value).over(within).alias(name) for name, value in values.items()])
    key = F.struct(F.col(group))
    ends = rows.groupBy("part").agg(F.min(key).alias("_low"), F.max(key).alias("_high"))
    at_ends = rows.join(F.broadcast(ends), "part").where((key == F.col("_low")) | (key == F.col("_high")))
    sums = at_ends.groupBy("part", F.col(group).alias("_group")).agg(*[total(v).alias(f"_{n}") for n, v in values.items()])
    earlier = Window.partitionBy("_group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(F.col("part").alias("_part"), "_group", *[total(F.col(f"_{n}")).over(earlier).alias(f"_{n}") for n in values])
    before = F.broadcast(before.where(F.col(f"_{next(iter(values))}").isNotNull()))
    joined = local.join(before, (F.col("part") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")), "left")
    return joined.select(*rows.columns, *[F.when(F.col("_part").isNull(), F.col(n)).otherwise(add(F.col(f"_{n}"), F.col(n))).alias(n)
                                          for n in values])


def numbered(rows: DataFrame, group: str, order: Sequence[str], name: str = "place") -> DataFrame:
    """``rows`` with their place from 0 within ``group`` in ascending ``order``, nulls first."""
    ranges = in_ranges(rows, group, order)
    placed = running_totals(ranges, group, order, {name: F.lit(1).cast("long")})
    return placed.withColumn(name, F.col(name) - 1).drop("part")
