"""Helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.session import new_run_dir

#: Tables up to this many rows are broadcast; larger ones are joined by shuffling.
BROADCAST_ROWS = 2_000_000


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` as a table written to the session's shared folder, so that lost executors cost no rework.

    A written table has no history: in loops, the optimiser would carry what it knows about
    all earlier rounds from one ``DataFrame.checkpoint`` to the next, which doubles each time.
    """
    path = new_run_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_by_size(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner",
                 rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``right`` by broadcast if it has at most ``rows`` rows, else let Spark shuffle both sides.

    ``right`` is counted first, so pass a checkpointed or otherwise cheap table of short rows.
    """
    return left.join(F.broadcast(right) if right.count() <= rows else right, on, how)


def materialise(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that Spark computes exactly once per row.

    They pass through a generator, which the optimiser neither inlines into later
    expressions nor moves filters across.
    """
    fields = [c.alias(name) for name, c in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null and blank texts have none.

    Splitting at one literal character is much faster than at a pattern.
    """
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
