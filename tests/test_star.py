"""Star-schema builders against the brute-force model, plus integrity of built stars."""

import pytest

import model
from helpers import rows_of


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def expected(odd):
    return model.star(model.clean(model.read_raw(odd)))


def test_shuffle_lookup_equals_broadcast_lookup(spark):
    from snapmart.operators.joins import lookup
    rows = spark.createDataFrame([(i, ["North", "South", None, "East"][i % 4]) for i in range(200)],
                                 "id int, club string").repartition(5)
    # Made-up clubs; 'North' is held under two keys on purpose.
    dim = spark.createDataFrame([(1, "North"), (2, "North"), (3, "South")], "clubid bigint, clubname string")
    small = rows_of(lookup(rows, dim, "club", "clubname", "clubid", "clubid", broadcast=True))
    big = rows_of(lookup(rows, dim, "club", "clubname", "clubid", "clubid", broadcast=False))
    assert small == big
    assert len(small) == 250


def test_shuffle_lookup_on_integer_labels(spark):
    from snapmart.operators.joins import lookup
    rows = spark.createDataFrame([(i, [2021, 2022, None][i % 3]) for i in range(30)], "id int, year int")
    dim = spark.createDataFrame([(1, 2021), (2, 2022)], "yearid bigint, year int")
    small = rows_of(lookup(rows, dim, "year", "year", "yearid", "yearid", broadcast=True))
    big = rows_of(lookup(rows, dim, "year", "year", "yearid", "yearid", broadcast=False))
    assert small == big and len(big) == 30


def test_common_labels_are_spread_in_a_shuffle_lookup(spark):
    """A club with a third of the rows, and a third without a club, don't gather in one task."""
    from pyspark.sql import functions as F

    from snapmart.operators.joins import lookup
    rows = spark.range(0, 9000, 1, 6).select(
        "id", F.when(F.col("id") % 3 == 0, "North").when(F.col("id") % 3 == 1, F.concat(F.lit("c"), "id")).alias("club"))
    dim = spark.createDataFrame([(1, "North"), (2, "c1"), (3, "c4"), (4, "c4")], "clubid bigint, clubname string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = lookup(rows, dim, "club", "clubname", "clubid", "clubid", broadcast=False)
        tasks = found.groupBy(F.spark_partition_id().alias("task")).count().collect()
        keys = dict(rows_of(found.groupBy("clubid").count()))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert keys == {1: 3000, 2: 1, 3: 1, 4: 1, None: 5998}
    assert len(tasks) == 8 and max(t["count"] for t in tasks) < 2 * 9001 / 8


def test_planted_key_violations_are_reported(spark):
    """Made-up tables with missing, repeated and orphaned keys; repeats of the fact count."""
    from snapmart.operators.integrity import check_foreign_keys, check_primary_key
    clubs = spark.createDataFrame([(1,), (2,), (2,), (None,), (None,), (3,)], "clubid bigint")
    years = spark.createDataFrame([(1,), (None,)], "yearid bigint")
    assert rows_of(check_primary_key({"clubs": (clubs, "clubid"), "years": (years, "yearid")})) == sorted(
        [("clubs", 2, 2), ("clubs", None, 2), ("years", None, 1)], key=repr)
    fact = spark.createDataFrame([(1, 1, 9), (1, 9, None), (7, 9, 2), (None, 3, 9), (1, 1, 1)],
                                 "yearid bigint, clubid bigint, loanedfromid bigint")
    report = check_foreign_keys(fact, {"yearid": (years, "yearid"), "clubid": (clubs, "clubid"),
                                       "loanedfromid": (clubs, "clubid")})
    assert rows_of(report) == [("clubid", 9, 2), ("loanedfromid", 9, 2), ("yearid", 7, 1)]


def test_foreign_keys_are_checked_in_one_pass_over_the_fact(spark, odd):
    from snapmart.plans.checks import check_foreign_keys
    plan = check_foreign_keys(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("bestpositionid") and plan.count("Generate explode") == 1
    # One fact scan and one for each of the five dimensions.
    assert plan.count("Relation") == 6
