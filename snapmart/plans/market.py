"""Dashboards of player values, wages and ratings over the star schema.

A player counts once per edition (and club), with the greatest known figure of their rows,
so a repeated load changes nothing. The fact is reduced to players before any join with a
larger dimension.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.operators.joins import checked_broadcast
from snapmart.sources.snapshots import read_table

# What a player's market value is judged by.
VALUE_DRIVERS = ["overall", "potential", "age", "internationalreputation", "weakfoot", "skillmoves"]


def player_years(fact: DataFrame, dimyear: DataFrame, keys: list[str], figures: list[str]) -> DataFrame:
    """One row per player, year and ``keys`` with the greatest non-NULL value of each figure."""
    years = checked_broadcast(dimyear.select("yearid", "year").distinct())
    return (fact.select("yearid", "playerid", *keys, *figures).join(years, "yearid")
            .groupBy("playerid", "year", *keys).agg(*[F.max(c).alias(c) for c in figures]))


def nation_values(fact: DataFrame, dimplayer: DataFrame, dimyear: DataFrame) -> DataFrame:
    """Total and mean value of the players of each nationality and year; NULL is one nationality."""
    players = dimplayer.select("playerid", "nationality").distinct()
    return (player_years(fact, dimyear, [], ["value_euro"]).join(players, "playerid")
            .groupBy("year", "nationality")
            .agg(F.sum("value_euro").alias("total_value_euro"), F.avg("value_euro").alias("mean_value_euro")))


def squad_values(fact: DataFrame, dimclub: DataFrame, dimyear: DataFrame) -> DataFrame:
    """Summed value and wages of each club name's players per year; keys that share a name pool together."""
    figures = ["value_euro", "wage_euro"]
    clubs = checked_broadcast(dimclub.select("clubid", "clubname").distinct())
    players = (player_years(fact, dimyear, ["clubid"], figures).join(clubs, "clubid")
               .groupBy("playerid", "year", "clubname").agg(*[F.max(c).alias(c) for c in figures]))
    return players.groupBy("year", "clubname").agg(
        F.sum("value_euro").alias("squad_value_euro"), F.sum("wage_euro").alias("wage_bill_euro"))


def rating_changes_by_age(fact: DataFrame, dimyear: DataFrame) -> DataFrame:
    """Mean change of the overall rating to the next year, by the age in the earlier year."""
    following = Window.partitionBy("playerid").orderBy("year")
    seasons = player_years(fact, dimyear, [], ["age", "overall"]).withColumns({
        "_next_year": F.lead("year").over(following), "_next_overall": F.lead("overall").over(following)})
    changes = seasons.where(F.col("_next_year") == F.col("year") + 1).select(
        "age", (F.col("_next_overall") - F.col("overall")).alias("change"))
    return changes.dropna().groupBy("age").agg(F.avg("change").alias("mean_change"))


def fair_values(fact: DataFrame, dimyear: DataFrame, learn_from: int = 2021, year: int = 2022) -> DataFrame:
    """Each player's value in ``year`` and what players like them were worth in ``learn_from``.

    A linear regression of the logarithm of the value, so estimates are above 0. A missing
    attribute counts as the mean of the players learnt from; without any such player every
    estimate is 1.
    """
    players = player_years(fact, dimyear, [], [*VALUE_DRIVERS, "value_euro"])
    priced = players.where((F.col("year") == learn_from) & (F.col("value_euro") > 0))
    wanted = players.where(F.col("year") == year)
    means = priced.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in VALUE_DRIVERS]).first()
    if not means["n"]:
        return wanted.select("playerid", "value_euro", F.lit(1.0).alias("estimated_value_euro"))

    def with_features(rows: DataFrame) -> DataFrame:
        known = {c: F.coalesce(F.col(c).cast("double"), F.lit(float(means[c] or 0))) for c in VALUE_DRIVERS}
        return VectorAssembler(inputCols=VALUE_DRIVERS, outputCol="features").transform(rows.withColumns(known))

    model = LinearRegression(labelCol="log_value").fit(with_features(priced.withColumn("log_value", F.log("value_euro"))))
    # The bounds keep the estimate a finite number above 0 for any attributes.
    estimate = F.exp(F.greatest(F.least("prediction", F.lit(100.0)), F.lit(-100.0)))
    return model.transform(with_features(wanted)).select(
        "playerid", "value_euro", estimate.alias("estimated_value_euro"))


# Jobs over a folder of warehouse tables -------------------------------------------------------

def nation_value_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and mean market value per nationality and edition."""
    return nation_values(*[read_table(spark, tables_dir, n) for n in ("factplayerstats", "dimplayer", "dimyear")])


def club_squad_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total market value and wage bill per club and edition."""
    return squad_values(*[read_table(spark, tables_dir, n) for n in ("factplayerstats", "dimclub", "dimyear")])


def rating_progression_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Development curve: mean change of the overall rating per age."""
    return rating_changes_by_age(*[read_table(spark, tables_dir, n) for n in ("factplayerstats", "dimyear")])


def estimate_fair_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value of every 2022 player beside an estimate from how 2021 players were valued."""
    return fair_values(*[read_table(spark, tables_dir, n) for n in ("factplayerstats", "dimyear")])
