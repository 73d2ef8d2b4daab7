"""Cross-snapshot reconciliation.

When one entity (a player) carries more than one distinct non-NULL value of an
attribute across snapshots, the rows of older snapshots take the value of the
newest snapshot. A NULL is never a value: it neither causes a conflict nor fills
a gap.

The per-entity facts (lowest, highest and newest value of each attribute) come from
one ``groupBy`` with map-side partial aggregation and are joined back on the key, so
an entity with a huge number of rows is pre-aggregated per task instead of being
gathered into one window partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stat(kind: str, c: str) -> str:
    return f"_rc_{kind}_{c}"


def reconcile_to_newest(df: DataFrame, key: str, period: str, newest, columns: Sequence[str],
                        same_as: Mapping[str, str] | None = None,
                        among: Mapping[str, str] | None = None) -> DataFrame:
    """Overwrite conflicting older values with the newest snapshot's value.

    ``columns`` are reconciled independently. A conflict is more than one distinct
    non-NULL value over all of the key's rows. Rows whose ``period`` is not
    ``newest`` then take the greatest non-NULL value among the key's newest rows; a
    key without such a value is left alone. ``same_as`` maps a column to a guard
    column: that column is only overwritten on rows whose guard equals the greatest
    non-NULL newest guard value (both non-NULL). ``among`` maps a column to a boolean
    column: only rows where it is true count for that column and are overwritten, so
    several rules with different row sets share one aggregation and one join.
    """
    same_as = dict(same_as or {})
    among = dict(among or {})
    is_newest = F.col(period) == F.lit(newest)
    aggs = []
    for c in columns:
        value = F.when(F.col(among[c]), F.col(c)) if c in among else F.col(c)
        aggs += [F.min(value).alias(_stat("min", c)), F.max(value).alias(_stat("max", c)),
                 F.max(F.when(is_newest, value)).alias(_stat("new", c))]
    for g in sorted(set(same_as.values())):
        aggs.append(F.max(F.when(is_newest, F.col(g))).alias(_stat("new", g)))
    stats = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    joined = df.join(stats, key, "left")
    replaced = {}
    for c in columns:
        cond = ((F.col(_stat("min", c)) != F.col(_stat("max", c)))
                & ~is_newest & F.col(_stat("new", c)).isNotNull())
        if c in same_as:
            g = same_as[c]
            cond = cond & (F.col(g) == F.col(_stat("new", g)))
        if c in among:
            cond = cond & F.col(among[c])
        replaced[c] = F.when(cond, F.col(_stat("new", c))).otherwise(F.col(c))
    return joined.select(*[replaced[c].alias(c) if c in replaced else F.col(c)
                           for c in df.columns])


def find_conflicts(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per (attribute, key) with more than one distinct non-NULL value.

    Columns are unpivoted to ``(attribute, value)`` text pairs, so one aggregation
    counts every attribute. Returns ``attribute, <key>, n_values``.
    """
    long = df.select(key, *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        key, list(columns), "attribute", "value")
    counts = (long.where(F.col("value").isNotNull())
              .groupBy("attribute", key)
              .agg(F.count_distinct("value").alias("n_values")))
    return counts.where(F.col("n_values") > 1).select("attribute", key, "n_values")
