"""Versions of each player's club, rating, value and wage, with the time each one held.

The store keeps two tables. ``observed`` has each reading of a player once, because a late
reading can split a version at any time between two others. ``versions`` has the history; a
batch adds new versions of just the players whose readings it adds to, and a player's newest
versions count. Nothing that is stored is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart import functions as sf
from snapmart.plans.players import clean_values, trimmed
from snapmart.sources.snapshots import EDITIONS, scan_snapshots
from snapmart.sources.warehouse import TableStore
from snapmart.streaming.latest_rows import stream_root

PLAYER = ["year", "playerid"]
TRACKED = [("clubname", "string"), ("overall", "int"), ("value_euro", "double"), ("wage_euro", "double")]
OBSERVED = [("year", "int"), ("playerid", "bigint"), ("scraped_at", "timestamp"), *TRACKED]
VERSIONS = [("year", "int"), ("playerid", "bigint"), ("known_from", "timestamp"), ("known_to", "timestamp"), *TRACKED]


def readings(raw: DataFrame) -> DataFrame:
    """The tracked values of raw rows, cleaned, once for each player and scrape time.

    Rows without a readable id are left out. Of different rows with one id and time, the one with
    the greatest values counts.
    """
    t = trimmed(raw)
    clean = clean_values(t)
    clean["clubname"] = sf.null_if_token(sf.unicode_trim(clean["clubname"]))
    rows = t.select("year", clean["playerid"].alias("playerid"), "scraped_at", *[clean[c].alias(c) for c, _ in TRACKED])
    tracked = F.struct(*[c for c, _ in TRACKED])
    return (rows.where("playerid is not null").groupBy(*PLAYER, "scraped_at").agg(F.max(tracked).alias("v"))
            .select(*PLAYER, "scraped_at", "v.*"))


def versions(observed: DataFrame) -> DataFrame:
    """One row for each time that a player's tracked values changed, from all readings of the player."""
    in_order = Window.partitionBy(*PLAYER)
    values = F.struct(*[c for c, _ in TRACKED])
    by_time = in_order.orderBy("scraped_at")
    changed = (observed.withColumn("before", F.lag(values).over(by_time)).withColumn("n", F.row_number().over(by_time))
               .where((F.col("n") == 1) | ~F.col("before").eqNullSafe(values)))
    return changed.select(*PLAYER, F.col("scraped_at").alias("known_from"),
                          F.lead("scraped_at").over(by_time).alias("known_to"), *[c for c, _ in TRACKED])


def _table(store: TableStore, name: str, columns) -> DataFrame:
    return store.read(name, columns) if store.exists(name) else store.spark.createDataFrame(
        [], ", ".join(f"{c} {t}" for c, t in columns))


def extend_history(store: TableStore, raw: DataFrame) -> None:
    """Take in a batch of raw rows, in any order of time; rows that are known already change nothing."""
    run = store.begin()
    known = _table(store, "observed", OBSERVED)
    new = run.append("observed", readings(raw).join(known, [*PLAYER, "scraped_at"], "left_anti"), OBSERVED)
    if new.isEmpty():
        return
    # All readings of the players with new ones; the other players' versions stay as they are.
    touched = new.select(*PLAYER).distinct()
    batch = int(store.meta().get("batch", 0)) + 1
    run.append("versions", versions(known.join(touched, PLAYER, "left_semi").unionByName(new))
               .withColumn("batch", F.lit(batch)), [*VERSIONS, ("batch", "int")])
    run.meta["batch"] = str(batch)
    run.commit()


def history(store: TableStore) -> DataFrame:
    """The current history: each player's versions from the last batch that touched the player."""
    stored = _table(store, "versions", [*VERSIONS, ("batch", "int")])
    last = stored.groupBy(*PLAYER).agg(F.max("batch").alias("batch"))
    return stored.join(last, [*PLAYER, "batch"], "left_semi").select(*[c for c, _ in VERSIONS])


def rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the rating files one after the other into the stored history, and return it."""
    store = TableStore(spark, stream_root(spark, "rating_history", tables_dir))
    for name, edition in EDITIONS.items():
        extend_history(store, scan_snapshots(spark, tables_dir, {name: edition}))
    return history(store)
