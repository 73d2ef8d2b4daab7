"""Warehouse repair and rating history against plain Python."""

import random
import tempfile
from collections import Counter, defaultdict

import pytest

import model
from helpers import rows_of
from snapmart.plans import history, repair
from snapmart.plans.checks import foreign_key_report, primary_key_report
from snapmart.schemas import FACT_COLUMNS, FOREIGN_KEYS, STAR_TABLES, names, struct
from snapmart.session import OUTPUT_DIR_CONF
from snapmart.sources.snapshots import read_table


@pytest.fixture(scope="module")
def repaired(spark, data_root):
    spark.conf.set(OUTPUT_DIR_CONF, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    fact = rows_of(repair.repair_warehouse(spark, f"{data_root}/odd"))
    tables = {name: repair.warehouse_store(spark).read(name) for name in [*STAR_TABLES, repair.QUARANTINE]}
    spark.conf.unset(OUTPUT_DIR_CONF)
    return fact, tables


def test_repaired_facts(spark, data_root, repaired):
    given = {name: read_table(spark, f"{data_root}/odd", name).collect() for name in STAR_TABLES}
    keys = {column: {r[key] for r in given[dim]} for column, (dim, key) in FOREIGN_KEYS.items()}
    smallest = defaultdict(list)
    for r in given["dimclub"]:
        smallest[r["clubname"]].append(r["clubid"])
    stays = {r["clubid"]: min(smallest[r["clubname"]]) for r in given["dimclub"]}
    good, orphans = set(), Counter()
    for r in given["factplayerstats"]:
        row = r.asDict()
        if any(row[c] is not None and row[c] not in known for c, known in keys.items()):
            orphans[tuple(row[c] for c in names(FACT_COLUMNS))] += 1
        else:
            row |= {c: stays.get(row[c]) for c in ("clubid", "loanedfromid")}
            good.add(tuple(row[c] for c in names(FACT_COLUMNS)))
    fact, tables = repaired
    assert fact == sorted(good, key=repr)
    assert orphans and rows_of(tables[repair.QUARANTINE]) == sorted(orphans.elements(), key=repr)
    assert len(stays) > len(set(stays.values())) == tables["dimclub"].count()


def test_repaired_tables_are_sound_and_stay_as_they_are(repaired):
    fact, tables = repaired
    assert primary_key_report(tables).count() == foreign_key_report(tables).count() == 0
    again = repair.repaired_tables(tables)
    assert rows_of(again["factplayerstats"]) == fact and again[repair.QUARANTINE].count() == 0
    assert rows_of(again["dimclub"]) == rows_of(tables["dimclub"])


def versions_model(rows):
    readings = {}
    for r in rows:
        values = (model.na(r["club"]), model.to_int(r["overall"]), model.money(r["value"]), model.money(r["wage"]))
        readings[r["year"], model.to_int(r["id"]), r["scraped_at"]] = values
    out = []
    for (year, player, at), values in sorted(readings.items()):
        if out and out[-1][:2] == [year, player]:
            if tuple(out[-1][4:]) == values:
                continue
            out[-1][3] = at
        out.append([year, player, at, None, *values])
    return sorted(map(tuple, out), key=repr)


def test_history_of_the_rating_files(spark, data_root):
    spark.conf.set(OUTPUT_DIR_CONF, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    try:
        got = rows_of(history.rating_history(spark, f"{data_root}/odd"))
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
    want = versions_model(model.trimmed(model.read_raw(f"{data_root}/odd")))
    assert got == want and any(r[3] for r in want)
