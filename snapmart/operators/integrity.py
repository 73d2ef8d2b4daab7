"""Integrity checks that report violations as rows instead of rejecting a load."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_primary_key(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values that are NULL or held by more than one row.

    ``tables`` maps a table name to ``(DataFrame, key column)``. Returns
    ``table_name, key_value, n_rows``.
    """
    frames = []
    for name, (df, key) in tables.items():
        counts = df.groupBy(F.col(key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("n_rows"))
        bad = counts.where(F.col("key_value").isNull() | (F.col("n_rows") > 1))
        frames.append(bad.select(F.lit(name).alias("table_name"),
                                 F.col("key_value").cast("bigint").alias("key_value"),
                                 "n_rows"))
    return _union(frames)


def check_foreign_keys(fact: DataFrame, keys: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Non-NULL fact key values with no parent row.

    ``keys`` maps a fact column to ``(parent DataFrame, parent key)``. All keys are unpivoted
    and counted in one pass over the fact; the anti join then sees one row for each column
    and value, and each parent once. Returns ``fk_column, key_value, n_rows``.
    """
    parents = {(id(dim), key): dim.select(F.col(key).cast("bigint").alias("key_value")) for dim, key in keys.values()}
    number = {parent: i for i, parent in enumerate(parents)}
    held = F.array(*[F.struct(F.lit(column).alias("fk_column"), F.lit(number[id(dim), key]).alias("parent"),
                              F.col(column).cast("bigint").alias("key_value"))
                     for column, (dim, key) in keys.items()])
    counts = (fact.select(F.explode(held).alias("k")).select("k.*").where(F.col("key_value").isNotNull())
              .groupBy("fk_column", "parent", "key_value").agg(F.count(F.lit(1)).alias("n_rows")))
    known = _union([df.withColumn("parent", F.lit(number[parent])) for parent, df in parents.items()])
    return counts.join(known, ["parent", "key_value"], "left_anti").select("fk_column", "key_value", "n_rows")


def check_column_lengths(tables: Mapping[str, tuple[DataFrame, str, Mapping[str, int]]]) -> DataFrame:
    """Text values longer than their declared limit, in characters (code points).

    ``tables`` maps a table name to ``(DataFrame, key column, {column: limit})``.
    Returns one row per distinct ``table_name, column_name, key_value, length``.
    """
    frames = []
    for name, (df, key, limits) in tables.items():
        for column, limit in limits.items():
            too_long = df.where(F.length(column) > limit).select(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(key).cast("bigint").alias("key_value"),
                F.length(column).cast("int").alias("length"))
            frames.append(too_long)
    return _union(frames).distinct()


def shared_labels(df: DataFrame, label: str, key: str, other: str) -> DataFrame:
    """Labels held by more than one row: ``label, n_keys, n_<other>s``.

    Used to find club names stored under several keys, which make a lookup by
    name return several keys.
    """
    groups = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_keys"),
                                   F.count_distinct(other).alias(f"n_{other}s"))
    return groups.where(F.col("n_keys") > 1)


def assert_empty(report: DataFrame, what: str) -> None:
    """Raise if a violation report holds any row.

    Reports are aggregates, so one ``count`` job evaluates every branch at once;
    a few violations are fetched only when there are some.
    """
    if report.count():
        sample = report.limit(5).collect()
        raise ValueError(f"{what} failed; first violations: {[r.asDict() for r in sample]}")
