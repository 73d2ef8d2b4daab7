"""Ordered top-k with explicit NULL placement and tie keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc_first(c: str, nulls: str = "first") -> Column:
    """Descending order with NULLs first (SQL ``DESC`` default) or last."""
    return F.desc_nulls_first(c) if nulls == "first" else F.desc_nulls_last(c)


def top_k(df: DataFrame, order: list[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows under ``order``; planned as one take-ordered step."""
    return df.orderBy(*order).limit(k)
