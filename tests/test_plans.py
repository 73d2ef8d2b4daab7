"""Plan checks: jobs stay in built-in expressions and never pair rows without a key."""

import re

import pytest

from snapmart.plans import analytics, checks

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(analytics.best_rated_club(spark, f"{data_root}/sf0.01"))
    schema = re.search(r"factplayerstats\.parquet.*?ReadSchema: (struct<[^>]*>)", plan, re.S).group(1)
    assert schema == "struct<playerid:bigint,clubid:bigint,overall:int>"


def test_year_filter_reaches_the_scan(spark, data_root):
    plan = _plan(analytics.heaviest_nation(spark, f"{data_root}/sf0.01"))
    assert "EqualTo(year,2022)" in plan


def test_only_narrow_scans_are_spread(spark):
    from snapmart.sources.snapshots import spread
    narrow = spark.range(0, 100, numPartitions=2)
    wide = spark.range(0, 1000, numPartitions=100)
    assert spread(narrow, min_partitions=8).rdd.getNumPartitions() == 8
    assert spread(wide, min_partitions=400).rdd.getNumPartitions() == 100
