"""Integrity reports over a folder of warehouse tables, and key lookups for raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart import functions as sf
from snapmart.operators import integrity
from snapmart.operators.joins import lookup
from snapmart.plans.players import KEY_COLUMNS, _raw, trimmed
from snapmart.schemas import COLUMN_LIMITS, FOREIGN_KEYS, PRIMARY_KEYS
from snapmart.sources.snapshots import read_table


def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated primary keys of the dimensions in ``tables``."""
    return integrity.check_primary_key(
        {name: (tables[name], key) for name, key in PRIMARY_KEYS.items() if name in tables})


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact key values of ``tables['factplayerstats']`` without a parent row."""
    return integrity.check_foreign_keys(
        tables["factplayerstats"],
        {column: (tables[dim], key) for column, (dim, key) in FOREIGN_KEYS.items()})


def column_length_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values longer than the declared limits of the player and club dimensions."""
    return integrity.check_column_lengths({
        "dimplayer": (tables["dimplayer"], "playerid", COLUMN_LIMITS["dimplayer"]),
        "dimclub": (tables["dimclub"], "clubid", COLUMN_LIMITS["dimclub"]),
    })


def _read(spark, tables_dir, *table_names):
    return {n: read_table(spark, tables_dir, n) for n in table_names}


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys that are NULL or held by more than one row."""
    return primary_key_report(_read(spark, tables_dir, *PRIMARY_KEYS))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact key values with no parent row in their dimension."""
    return foreign_key_report(_read(spark, tables_dir, *PRIMARY_KEYS, "factplayerstats"))


def check_column_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse text values longer than their declared column limits."""
    return column_length_report(_read(spark, tables_dir, "dimplayer", "dimclub"))


def duplicate_club_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Club names held under more than one key: ``clubname, n_keys, n_logos``."""
    club = read_table(spark, tables_dir, "dimclub")
    return integrity.shared_labels(club, "clubname", "clubid", "clublogo").select(
        "clubname", "n_keys", F.col("n_clublogos").alias("n_logos"))


def club_keys_for_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Club keys for raw rows, matched by trimmed club name against the club dimension."""
    t = trimmed(_raw(spark, tables_dir))
    rows = t.select(*KEY_COLUMNS, sf.null_if_blank("club").alias("clubname"))
    dim = read_table(spark, tables_dir, "dimclub")
    return lookup(rows, dim, "clubname", "clubname", "clubid", "clubid").select(
        *KEY_COLUMNS, "clubname", "clubid")


def role_keys_for_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position and work-rate keys for raw rows, each dimension used in two roles."""
    t = trimmed(_raw(spark, tables_dir))
    attack, defense = sf.split_work_rate("work_rate")
    rows = t.select(*KEY_COLUMNS,
                    sf.null_if_blank(sf.text_after_tag("position")).alias("_pos"),
                    sf.null_if_blank("best_position").alias("_best"),
                    attack.alias("_attack"), defense.alias("_defense"))
    position = read_table(spark, tables_dir, "dimposition")
    workrate = read_table(spark, tables_dir, "dimworkrate")
    rows = lookup(rows, position, "_pos", "position", "positionid", "positionid")
    rows = lookup(rows, position, "_best", "position", "positionid", "bestpositionid")
    rows = lookup(rows, workrate, "_attack", "workratevalue", "workrateid", "attackworkrateid")
    rows = lookup(rows, workrate, "_defense", "workratevalue", "workrateid", "defenseworkrateid")
    return rows.select(*KEY_COLUMNS, "positionid", "bestpositionid", "attackworkrateid",
                       "defenseworkrateid")
