"""Value and rating dashboards on small made-up tables with answers worked out by hand."""

import math

import pytest

from helpers import rows_of
from snapmart.plans import market, players
from snapmart.schemas import RAW_TEXT_COLUMNS, raw_columns, struct

FACT = ("yearid long, playerid long, clubid long, value_euro double, wage_euro double, age int, overall int, "
        "potential int, internationalreputation double, weakfoot double, skillmoves double")


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(1, 10, 1, 100.0, 5.0, 20, 60), (2, 10, 1, 400.0, 6.0, 21, 64), (2, 10, 3, 300.0, 8.0, 21, 64),
            (1, 20, 2, None, None, 20, 70), (2, 20, 2, None, None, 21, 68), (2, 20, 2, None, None, 21, 68),
            (1, 30, 1, 0.0, 1.0, None, 50), (2, 30, 1, 50.0, None, 31, 51), (9, 30, 1, 999.0, 9.0, 40, 99)]
    fact = spark.createDataFrame([r + (None,) * 4 for r in rows], FACT)
    dimplayer = spark.createDataFrame([(10, "Norden"), (10, "Norden"), (20, "Suden"), (30, "Norden")],
                                      "playerid long, nationality string")
    clubs = spark.createDataFrame([(1, "North"), (2, "South"), (3, "North")], "clubid long, clubname string")
    years = spark.createDataFrame([(1, 2021), (2, 2022)], "yearid long, year int")
    return fact, dimplayer, clubs, years


def test_nation_values(tables):
    fact, dimplayer, _, years = tables
    assert rows_of(market.nation_values(fact, dimplayer, years)) == sorted([
        (2021, "Norden", 100.0, 50.0), (2021, "Suden", None, None),
        (2022, "Norden", 450.0, 225.0), (2022, "Suden", None, None)], key=repr)


def test_squad_values(tables):
    fact, _, clubs, years = tables
    # A player under both keys of a club name counts once, with the greatest of each figure.
    assert rows_of(market.squad_values(fact, clubs, years)) == sorted([
        (2021, "North", 100.0, 6.0), (2021, "South", None, None),
        (2022, "North", 450.0, 8.0), (2022, "South", None, None)], key=repr)


def test_rating_changes_by_age(tables):
    fact, _, _, years = tables
    assert rows_of(market.rating_changes_by_age(fact, years)) == [(20, 1.0)]


def test_fair_values_follow_the_earlier_year(spark, tables):
    years = tables[3]
    rows = [(y, p, 1, math.exp(o / 10) if y == 1 else 7.0, None, 25, o, o, 1.0, 3.0, None)
            for y in (1, 2) for p, o in enumerate(range(40, 90))]
    fact = spark.createDataFrame([*rows, (2, 99, 1, None, None, None, None, None, None, None, None)], FACT)
    got = {r[0]: r[1:] for r in map(tuple, market.fair_values(fact, years).collect())}
    assert len(got) == 51 and got[99][0] is None and got[99][1] > 0
    assert all(got[p] == (7.0, pytest.approx(math.exp((40 + p) / 10), rel=0.05)) for p in range(50))
    nobody = market.fair_values(fact.where("yearid = 2"), years)
    assert {r["estimated_value_euro"] for r in nobody.collect()} == {1.0}


def test_unreadable_texts(spark):
    # Made-up raw rows with texts that cleaning can't read.
    odd = {"id": " 7 ", "height": "1.8m", "joined": " soon", "jersey_number": "7.5", "position": "ST", "age": " N/A ",
           "value": "\u20ac5M", "weight": "  "}
    row = tuple(odd.get(c) for c in RAW_TEXT_COLUMNS) + (None,)
    raw = spark.createDataFrame([row, row], struct(raw_columns())).selectExpr("*", "2022 as year")
    assert rows_of(players.unreadable_texts(raw)) == sorted([
        (2022, "height", "1.8m", 2), (2022, "joined", "soon", 2), (2022, "jersey_number", "7.5", 2),
        (2022, "position", "ST", 2)], key=repr)
