"""Append a newly cleaned export into an existing warehouse.

Existing rows and keys never change. Labels the warehouse already knows keep their
keys: clubs are matched by name (a name the warehouse holds under two keys keeps
both), positions, work rates and years by value. Unknown labels and new players are
appended with keys numbered after the current largest key, and every clean row of
the export becomes a fact row. Only the appended rows are checked: their keys must
not collide with existing ones, and every key of an appended fact row must have a
parent. Only appended rows are written: the merged tables are the existing files plus one new
folder each, published in one commit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.operators.cleaning import conform
from snapmart.operators.integrity import assert_empty
from snapmart.operators.keys import dense_keys
from snapmart.plans.checks import foreign_key_report, primary_key_report
from snapmart.plans.loading import warehouse_store, write_work_table
from snapmart.plans.star import build_dim_player, build_fact
from snapmart.schemas import FACT_COLUMNS, PRIMARY_KEYS, STAR_TABLES
from snapmart.sources.snapshots import read_table, table_path


def _next_key(dim: DataFrame, key: str) -> int:
    """One past the largest key (1 for an empty dimension)."""
    return (dim.agg(F.max(key)).first()[0] or 0) + 1


def new_labels(dim: DataFrame, candidates: DataFrame, match_on: list[str], order_by: list[str],
               key: str) -> DataFrame:
    """Candidate rows whose ``match_on`` values the dimension lacks, numbered after its largest key."""
    new = candidates.join(dim.select(*match_on).distinct(), match_on, "left_anti").distinct()
    return dense_keys(new, order_by, key, start=_next_key(dim, key))


def merge_export(export: DataFrame, tables: dict[str, DataFrame],
                 write: Callable[[str, DataFrame], DataFrame] = lambda name, df: df) -> dict[str, dict[str, DataFrame]]:
    """Merged star tables and their appended rows, from a clean export with ``scraped_at``.

    ``write`` stores the appended rows of a table and returns them read back, so that they are
    worked out once although the fact's lookups read them again.
    """
    rates = export.select(F.explode(F.array("attackworkrate", "defenseworkrate")).alias("workratevalue"))
    labels = {
        "dimyear": (export.select("year"), ["year"], ["year"], "yearid"),
        "dimposition": (export.select("position"), ["position"], ["position"], "positionid"),
        "dimworkrate": (rates, ["workratevalue"], ["workratevalue"], "workrateid"),
        "dimclub": (export.select("clubname", "clublogo"), ["clubname"], ["clubname", "clublogo"], "clubid"),
    }
    existing = {name: conform(tables[name], columns) for name, columns in STAR_TABLES.items()}
    appended = {name: write(name, conform(new_labels(existing[name], rows.na.drop(), *how), STAR_TABLES[name]))
                for name, (rows, *how) in labels.items()}
    appended["dimplayer"] = write("dimplayer", build_dim_player(export).join(
        existing["dimplayer"].select("playerid").distinct(), "playerid", "left_anti"))
    merged = {name: existing[name].unionByName(new) for name, new in appended.items()}
    appended["factplayerstats"] = write("factplayerstats", build_fact(
        export, merged["dimyear"], merged["dimclub"], merged["dimposition"], merged["dimworkrate"]))
    merged["factplayerstats"] = existing["factplayerstats"].unionByName(appended["factplayerstats"])
    return {"merged": merged, "appended": appended}


def merge_export_into_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the rating files and append them to the warehouse tables of ``tables_dir``.

    Publishes the merged warehouse in the versioned store, with the existing files read where
    they lie, and returns the merged fact table read back.
    """
    run = warehouse_store(spark).begin()
    tables = {name: read_table(spark, tables_dir, name) for name in STAR_TABLES}
    for name in STAR_TABLES:
        run.adopt(name, table_path(tables_dir, name))
    parts = merge_export(write_work_table(spark, tables_dir, run), tables,
                         lambda name, df: run.append(name, df, STAR_TABLES[name]))
    merged, appended = parts["merged"], parts["appended"]
    collisions = primary_key_report({name: merged[name].join(appended[name].select(key).distinct(), key, "left_semi")
                                     for name, key in PRIMARY_KEYS.items()})
    assert_empty(collisions, "key check of appended dimension rows")
    orphans = foreign_key_report({**merged, "factplayerstats": appended["factplayerstats"]})
    assert_empty(orphans, "foreign key check of appended facts")
    run.commit()
    return run.read("factplayerstats", FACT_COLUMNS)
