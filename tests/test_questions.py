"""The warehouse questions on small made-up tables with answers worked out by hand."""

from datetime import date

import pytest

from helpers import rows_of
from snapmart.plans import analytics

FACT = ("yearid long, playerid long, clubid long, value_euro double, wage_euro double, weight_kg int, overall int, "
        "joined date, contractvaliduntil int")


@pytest.fixture(scope="module")
def tables(spark):
    d = date
    fact = spark.createDataFrame([
        (1, 10, 1, 100.0, 5.0, 80, 60, d(2018, 7, 1), 2022),
        (2, 10, 1, 400.0, 6.0, 82, 64, d(2018, 7, 1), 2025),
        (1, 20, 1, 500.0, 9.0, 70, 70, d(2019, 1, 1), 2021),
        (2, 20, 2, 800.0, 2.0, 90, 70, d(2021, 8, 1), 2023),
        # A repeated load of the same row counts twice in sums and pairs.
        (2, 20, 2, 800.0, 2.0, 90, 70, d(2021, 8, 1), 2023),
        (2, 30, None, 50.0, None, None, 90, None, None),
    ], FACT)
    players = spark.createDataFrame([(10, "Ada", "Norden"), (20, "Bo", "Suden"), (30, "Cy", None)],
                                    "playerid long, name string, nationality string")
    clubs = spark.createDataFrame([(1, "North"), (2, "South")], "clubid long, clubname string")
    years = spark.createDataFrame([(1, 2021), (2, 2022)], "yearid long, year int")
    return fact, players, clubs, years


def test_value_increase(tables):
    fact, players, _, years = tables
    assert rows_of(analytics.value_changes(fact, players, years)) == [
        (10, "Ada", 2021, 300.0), (20, "Bo", 2021, 300.0), (20, "Bo", 2021, 300.0)]
    # Both rose by 300: the lower id comes first.
    assert rows_of(analytics.top_value_increase_from(fact, players, years)) == [(10, "Ada", 300.0)]
    assert rows_of(analytics.top_value_increase_from(fact, players, years, k=2)) == [
        (10, "Ada", 300.0), (20, "Bo", 300.0)]


def test_total_wage(tables):
    fact, players, _, _ = tables
    assert rows_of(analytics.total_wages(fact, players)) == [(10, "Ada", 11.0), (20, "Bo", 13.0), (30, "Cy", None)]
    # A player without any known wage sorts first unless asked otherwise.
    assert [r[0] for r in analytics.top_total_wage_from(fact, players).collect()] == [30]
    assert [r[0] for r in analytics.top_total_wage_from(fact, players, 2, nulls="last").collect()] == [20, 10]


def test_club_tenure(tables):
    fact, players, clubs, _ = tables
    got = analytics.longest_club_tenure_from(fact, players, clubs, k=2).collect()
    assert [tuple(r) for r in got] == [("Ada", "North", date(2018, 7, 1), 7), ("Bo", "North", date(2019, 1, 1), 2)]
    assert analytics.club_tenures_from(fact, players, clubs).count() == 3


def test_weight_by_nation(tables):
    fact, players, _, years = tables
    got = rows_of(analytics.weight_by_nation(fact, players, years))
    assert got == sorted([(2021, "Norden", 80.0, 1), (2021, "Suden", 70.0, 1), (2022, "Norden", 82.0, 1),
                          (2022, "Suden", 90.0, 2), (2022, None, None, 1)], key=repr)
    assert [tuple(r) for r in analytics.heaviest_nation_from(fact, players, years, k=2).collect()] == [
        (None, None), ("Suden", 90.0)]


def test_club_ratings(tables):
    fact, _, clubs, _ = tables
    got = {r["clubname"]: (r["average_overall"], r["n_rows"]) for r in analytics.club_ratings(fact, clubs, 1).collect()}
    assert got == {"North": (pytest.approx(194 / 3), 3), "South": (70.0, 2)}
    assert [r["clubname"] for r in analytics.best_rated_club_from(fact, clubs, min_rows=3).collect()] == ["North"]
