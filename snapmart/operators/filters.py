"""Row filters driven by computed sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.operators.joins import checked_broadcast


def value_counts(df: DataFrame, column: str, count_as: str = "n") -> DataFrame:
    """Frequency of each non-NULL value of ``column`` (partial aggregation, one shuffle)."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_as)))


def keep_frequent(df: DataFrame, column: str, min_count: int = 2) -> DataFrame:
    """Keep whole rows whose ``column`` value occurs at least ``min_count`` times.

    Rows with a NULL value are dropped. The value counts are aggregated first and the
    kept values joined back with a left semi join, broadcast when their number is
    under the broadcast ceiling; a window over the value would put the most common
    value's rows into a single task.
    """
    frequent = (value_counts(df, column, "_kf_n")
                .where(F.col("_kf_n") >= min_count).select(column))
    return df.join(checked_broadcast(frequent), column, "left_semi")


def flag_frequent(df: DataFrame, column: str, flag: str, min_count: int = 2,
                  counts_from: DataFrame | None = None) -> DataFrame:
    """Add boolean ``flag``: whether ``column`` is non-NULL and occurs at least ``min_count`` times.

    Counts come from ``counts_from`` (default ``df``), which may be a narrow
    projection of the same rows so that counting reads one column only.
    """
    source = counts_from if counts_from is not None else df
    frequent = (value_counts(source, column, "_kf_n")
                .where(F.col("_kf_n") >= min_count)
                .select(F.col(column).alias("_kf_value"), F.lit(True).alias(flag)))
    joined = df.join(checked_broadcast(frequent), F.col(column) == F.col("_kf_value"), "left")
    return joined.drop("_kf_value").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
