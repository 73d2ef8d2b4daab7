"""Relational databases over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
               mode: str = "overwrite") -> None:
    """Replace (or append to) a database table with ``df``.

    ``truncate`` keeps the table definition on overwrite where the database allows it.
    """
    opts = {"url": url, "dbtable": table, "truncate": "true", **(properties or {})}
    df.write.format("jdbc").options(**opts).mode(mode).save()


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: Mapping[str, str] | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a database table, split into ``num_partitions`` range queries on a numeric key."""
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **(properties or {}))
    if partition_column:
        reader = reader.options(partitionColumn=partition_column, lowerBound=str(lower_bound),
                                upperBound=str(upper_bound), numPartitions=str(num_partitions))
    return reader.load()


def roundtrip(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
              key: str | None = None, num_partitions: int = 8) -> DataFrame:
    """Replace a database table with ``df`` and read it back, partitioned on ``key`` if given."""
    write_jdbc(df, url, table, properties)
    spark = df.sparkSession
    if key is None:
        return read_jdbc(spark, url, table, properties)
    bounds = df.agg({key: "min"}).first()[0], df.agg({key: "max"}).first()[0]
    if bounds[0] is None:
        return read_jdbc(spark, url, table, properties)
    return read_jdbc(spark, url, table, properties, key, bounds[0], bounds[1] + 1, num_partitions)
