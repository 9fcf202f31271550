"""Generic table operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows: any ``n`` rows when unordered (a scan stops early),
    else the first ``n`` by ``order_by`` (a per-partition top-n and a merge)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
