"""Appending a cleaned export to an existing warehouse keeps every existing row and key."""

import pytest

from helpers import rows_of
from snapmart.plans import players
from snapmart.plans.merge import merge_export
from snapmart.schemas import STAR_TABLES
from snapmart.sources.snapshots import read_table


@pytest.fixture(scope="module")
def merged(spark, data_root):
    folder = f"{data_root}/odd"
    tables = {n: read_table(spark, folder, n) for n in STAR_TABLES}
    export = players.clean_table(spark, folder).checkpoint(eager=True)
    return tables, export, merge_export(export, tables)


def test_existing_rows_are_kept(merged):
    tables, _, parts = merged
    for name, columns in STAR_TABLES.items():
        existing = set(rows_of(tables[name].select(*[c for c, _ in columns])))
        assert existing <= set(rows_of(parts["merged"][name]))


def test_new_keys_follow_existing_keys(merged):
    tables, _, parts = merged
    for name, key in [("dimclub", "clubid"), ("dimyear", "yearid"), ("dimposition", "positionid"),
                      ("dimworkrate", "workrateid")]:
        top = tables[name].agg({key: "max"}).first()[0]
        new = [r[0] for r in parts["appended"][name].select(key).collect()]
        assert sorted(new) == list(range(top + 1, top + 1 + len(new)))


def test_every_clean_row_becomes_facts(merged):
    tables, export, parts = merged
    n_existing = tables["factplayerstats"].count()
    assert parts["merged"]["factplayerstats"].count() == n_existing + parts["appended"]["factplayerstats"].count()
    assert parts["appended"]["factplayerstats"].count() >= export.count()


def test_known_club_names_reuse_their_keys(merged):
    tables, _, parts = merged
    known = {r[0]: r[1] for r in tables["dimclub"].groupBy("clubname").agg({"clubid": "min"}).collect()}
    new_names = {r[0] for r in parts["appended"]["dimclub"].select("clubname").collect()}
    assert not (new_names & set(known))
