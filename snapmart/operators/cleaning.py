"""Whole-table cleaning passes over text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.config import NA_TOKENS
from snapmart.functions.text import null_if_token, unicode_trim


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]


def trim_strings(df: DataFrame, columns=None) -> DataFrame:
    """Strip leading and trailing Unicode whitespace from every text column, in one projection."""
    targets = set(columns if columns is not None else _string_columns(df))
    return df.select(*[unicode_trim(c).alias(c) if c in targets else F.col(c)
                       for c in df.columns])


def blank_to_null(df: DataFrame, columns=None, tokens=NA_TOKENS) -> DataFrame:
    """Turn ``''`` and exact missing-value tokens into NULL in every text column."""
    targets = set(columns if columns is not None else _string_columns(df))
    return df.select(*[null_if_token(c, tokens).alias(c) if c in targets else F.col(c)
                       for c in df.columns])


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case column names without their spaces and underscores; reject collisions."""
    new = ["".join(c.replace("_", " ").split()).lower() for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"normalised column names collide: {new}")
    return df.toDF(*new)


def conform(df: DataFrame, columns) -> DataFrame:
    """Project ``df`` onto declared ``(name, type)`` columns, in order, casting each."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in columns])
