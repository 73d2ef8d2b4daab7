"""Approximate distinct-player counts stay within 5% (or 1) of the exact counts."""

import duckdb
import pytest

from snapmart.plans import analytics

EXACT_BY_CLUB = """
SELECT dc.clubname, COUNT(DISTINCT f.playerid) FROM factplayerstats f
JOIN dimclub dc ON f.clubid = dc.clubid GROUP BY dc.clubname"""
EXACT_BY_NATION = """
SELECT CAST(dy.year AS INTEGER), dp.nationality, COUNT(DISTINCT f.playerid) FROM factplayerstats f
JOIN dimplayer dp ON f.playerid = dp.playerid JOIN dimyear dy ON f.yearid = dy.yearid
GROUP BY dy.year, dp.nationality"""


def _exact(folder, sql):
    con = duckdb.connect()
    for t in ["factplayerstats", "dimclub", "dimplayer", "dimyear"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return {tuple(r[:-1]): r[-1] for r in con.execute(sql).fetchall()}


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_estimates_within_tolerance(spark, data_root, table):
    folder = f"{data_root}/{table}"
    for job, sql, keys in [(analytics.approx_players_per_club, EXACT_BY_CLUB, ["clubname"]),
                           (analytics.approx_players_per_nation, EXACT_BY_NATION, ["year", "nationality"])]:
        exact = _exact(folder, sql)
        got = {tuple(r[k] for k in keys): r["players"] for r in job(spark, folder).collect()}
        assert set(got) == set(exact)
        for key, n in exact.items():
            assert abs(got[key] - n) <= max(1, 0.05 * n), (key, got[key], n)
