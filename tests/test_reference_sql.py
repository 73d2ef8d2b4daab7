"""Warehouse jobs against their DuckDB reference SQL, on every table folder."""

import math

import duckdb
import pytest

from snapmart.plans import analytics, checks, players
from snapmart.plans.reference_sql import reference_sql

JOBS = {
    "player_season_view": analytics.player_season_view,
    "next_period_pairs": analytics.next_period_pairs,
    "loan_pairs": analytics.loan_pairs,
    "club_moves": analytics.club_moves,
    "check_primary_key": checks.check_primary_key,
    "check_foreign_keys": checks.check_foreign_keys,
    "check_column_lengths": checks.check_column_lengths,
    "duplicate_club_names": checks.duplicate_club_names,
    "duplicate_snapshot_keys": players.duplicate_snapshot_keys,
}
TABLES = ["ratings_2021", "ratings_2022", "dimplayer", "dimclub", "dimyear", "dimposition",
          "dimworkrate", "factplayerstats"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_every_reference_statement_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, folder, duck, name):
    df = JOBS[name](spark, folder)
    got = _rows(tuple(r) for r in df.collect())
    want = _rows(duck.execute(reference_sql()[name]).fetchall())
    assert got == want
    cols = [d[0] for d in duck.execute(reference_sql()[name]).description]
    assert cols == df.columns
