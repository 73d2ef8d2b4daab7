"""Opt-in variants of the star builders and the club rating."""

import datetime

from helpers import rows_of
from snapmart.plans.analytics import best_rated_club_from, club_ratings


def test_threshold_on_distinct_players(spark):
    # Made-up fact rows: three players over two editions at one club.
    fact = spark.createDataFrame([(p, 1, 70 + p) for p in (1, 2, 3) for _ in (2021, 2022)],
                                 "playerid bigint, clubid bigint, overall int")
    club = spark.createDataFrame([(1, "North")], "clubid bigint, clubname string")
    assert rows_of(club_ratings(fact, club, min_rows=3)) == [("North", 72.0, 6)]
    assert rows_of(club_ratings(fact, club, min_rows=4, distinct_players=True)) == []
    assert rows_of(best_rated_club_from(fact, club, min_rows=3, distinct_players=True)) == [("North", 72.0)]
