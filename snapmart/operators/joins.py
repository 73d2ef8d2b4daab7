"""Joins whose strategy depends on a checked size.

A lookup side is broadcast only after counting it against a ceiling; beyond the
ceiling the join stays a shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.config import BROADCAST_MAX_ROWS


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if its row count is under the ceiling, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


# A shuffle lookup spreads this many of the most common labels, each over this many keys.
COMMON_LABELS = 1000
SPREAD = 64


def lookup(df: DataFrame, dim: DataFrame, label: str | Column, dim_label: str,
           dim_key: str, key_as: str, max_rows: int = BROADCAST_MAX_ROWS,
           broadcast: bool | None = None) -> DataFrame:
    """Left join ``df`` to ``dim`` on ``label == dim_label`` and add ``dim_key`` as ``key_as``.

    A NULL label, or one the dimension lacks, gives a NULL key. A label the
    dimension holds under several keys repeats the row once per key. The dimension
    is broadcast when it has at most ``max_rows`` rows, or as ``broadcast`` says when
    the caller has already checked. In a shuffle join, rows with a NULL label or one of the
    most common ones are spread over ``SPREAD`` join keys, and the dimension's rows for the
    common ones are repeated for each, so no label's rows meet in one task.
    """
    label_col = F.col(label) if isinstance(label, str) else label
    side = dim.select(F.col(dim_label).alias("_lk_label"), F.col(dim_key).alias(key_as))
    small = fits_broadcast(side, max_rows) if broadcast is None else broadcast
    if small:
        side = F.broadcast(side)
        return df.join(side, label_col == side["_lk_label"], "left").drop("_lk_label")
    labels = df.select(label_col.alias("label")).where("label is not null").groupBy("label").count()
    common = [r["label"] for r in labels.orderBy(F.desc("count")).limit(COMMON_LABELS).collect()]
    keyed = df.withColumn("_lk_key", label_col).withColumn("_lk_part", F.when(
        F.col("_lk_key").isNull() | F.col("_lk_key").isin(common),
        F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD))).otherwise(0))
    parts = F.when(F.col("_lk_label").isin(common), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    side = side.withColumn("_lk_side", F.explode(parts))
    return (keyed.join(side, (F.col("_lk_key") == F.col("_lk_label")) & (F.col("_lk_part") == F.col("_lk_side")), "left")
            .drop("_lk_key", "_lk_part", "_lk_label", "_lk_side"))
