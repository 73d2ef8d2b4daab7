"""Repair of a warehouse that repeated loads have damaged.

Players and clubs are made unique, facts follow the club key that stays, facts with unknown
keys move to a quarantine table, and repeated facts become one. All tables are checked and
published together, so a failed run leaves the previous ones in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.operators.cleaning import conform
from snapmart.operators.integrity import assert_empty, shared_labels
from snapmart.operators.joins import checked_broadcast, lookup
from snapmart.plans.checks import foreign_key_report, primary_key_report
from snapmart.plans.loading import warehouse_store
from snapmart.schemas import FACT_COLUMNS, PRIMARY_KEYS, STAR_TABLES
from snapmart.session import stored_columns
from snapmart.sources.snapshots import read_table

QUARANTINE = "factplayerstats_quarantine"


def orphans_flagged(tables: dict[str, DataFrame]) -> DataFrame:
    """The fact with ``_orphan``: whether any of a row's keys is unknown to its dimension.

    The unknown values are listed first, in one pass; only columns that have some are joined.
    """
    unknown = stored_columns(foreign_key_report(tables))
    fact, flags = tables["factplayerstats"], [F.lit(False)]
    for column in sorted(r[0] for r in unknown.select("fk_column").distinct().collect()):
        values = unknown.where(F.col("fk_column") == column).select(F.col("key_value").alias(f"_no_{column}"))
        fact = fact.join(checked_broadcast(values), F.col(column) == F.col(f"_no_{column}"), "left")
        flags.append(F.col(f"_no_{column}").isNotNull())
    return fact.select(*[c for c, _ in FACT_COLUMNS], reduce(lambda a, b: a | b, flags).alias("_orphan"))


def repaired_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six repaired tables and the quarantined facts.

    Of clubs with one name, the smallest key stays. A fact row counts as an orphan by the
    dimensions as given; quarantined rows are unchanged and keep their repeats.
    """
    clubs = tables["dimclub"]
    kept = clubs.groupBy("clubname").agg(F.min_by("clublogo", "clubid").alias("clublogo"), F.min("clubid").alias("clubid"))
    moved = (clubs.join(kept.select("clubname", F.col("clubid").alias("kept_id")), "clubname")
             .where("clubid != kept_id").select("clubid", "kept_id"))
    moved = stored_columns(moved.distinct())
    flagged = stored_columns(orphans_flagged(tables))
    fact = flagged.where("not _orphan")
    for column in ("clubid", "loanedfromid"):
        fact = lookup(fact, moved, column, "clubid", "kept_id", "_kept")
        fact = fact.withColumn(column, F.coalesce("_kept", column)).drop("_kept")
    repaired = {name: tables[name].dropDuplicates([key]) for name, key in PRIMARY_KEYS.items()}
    repaired |= {"dimclub": kept, "factplayerstats": fact.drop("_orphan").distinct(),
                 QUARANTINE: flagged.where("_orphan")}
    return {name: conform(df, STAR_TABLES.get(name, FACT_COLUMNS)) for name, df in repaired.items()}


def repair_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the warehouse tables of ``tables_dir``, publish them and return the repaired fact."""
    run = warehouse_store(spark).begin()
    repaired = repaired_tables({name: read_table(spark, tables_dir, name) for name in STAR_TABLES})
    written = {name: run.write(name, df) for name, df in repaired.items()}
    assert_empty(primary_key_report(written), "primary key check")
    assert_empty(foreign_key_report(written), "foreign key check")
    assert_empty(shared_labels(written["dimclub"], "clubname", "clubid", "clublogo"), "club name check")
    run.commit()
    return run.read("factplayerstats", FACT_COLUMNS)
