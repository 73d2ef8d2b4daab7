"""Scouting questions over the warehouse: the best eleven of each nation, and playing styles."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.operators.joins import checked_broadcast
from snapmart.schemas import SKILLS
from snapmart.session import stored_columns
from snapmart.sources.snapshots import read_table

# The positions of an eleven, in the order of its slots.
FORMATION = ("GK", "LB", "CB", "CB", "RB", "CM", "CM", "CM", "LW", "ST", "RW")
ELEVENS = "year int, nationality string, slot int, position string, playerid bigint, overall int, total_overall bigint"
STYLES = 8
# Starting points tried for the styles; the tightest result counts.
SEEDS = (1, 2, 3)


def best_assignment(worth: np.ndarray) -> np.ndarray | None:
    """The column for each row of ``worth`` with the greatest total, each used once; -inf is ruled out.

    Rows are added one by one along the cheapest path of exchanges. None if some row gets no column.
    """
    rows, columns = worth.shape
    cost = -worth
    row_price, column_price = np.zeros(rows), np.zeros(columns + 1)
    holder = np.full(columns + 1, -1)
    for row in range(rows):
        holder[columns], at = row, columns
        least, came_from, done = np.full(columns, np.inf), np.full(columns, -1), np.zeros(columns + 1, bool)
        while holder[at] >= 0:
            done[at] = True
            own = holder[at]
            reach = cost[own] - row_price[own] - column_price[:columns]
            nearer = ~done[:columns] & (reach < least)
            least[nearer], came_from[nearer] = reach[nearer], at
            free = np.where(done[:columns], np.inf, least)
            if not columns or np.isinf(free.min()):
                return None
            step = free.min()
            row_price[holder[done]] += step
            column_price[done] -= step
            least[~done[:columns]] -= step
            at = int(free.argmin())
        while at != columns:
            holder[at], at = holder[came_from[at]], came_from[at]
    out = np.empty(rows, int)
    out[holder[:columns][holder[:columns] >= 0]] = np.flatnonzero(holder[:columns] >= 0)
    return out


def _eleven(candidates: pd.DataFrame) -> pd.DataFrame:
    players = candidates.groupby("playerid", sort=True)["overall"].first()
    place = {player: i for i, player in enumerate(players.index)}
    worth = np.full((len(FORMATION), len(players)), -np.inf)
    for player, position, overall in candidates[["playerid", "position", "overall"]].itertuples(index=False):
        worth[[slot for slot, p in enumerate(FORMATION) if p == position], place[player]] = overall
    chosen = best_assignment(worth)
    if chosen is None:
        return pd.DataFrame(columns=[c.split()[0] for c in ELEVENS.split(", ")])
    overall = players.to_numpy()[chosen]
    return pd.DataFrame({"year": candidates["year"].iloc[0], "nationality": candidates["nationality"].iloc[0],
                         "slot": np.arange(1, len(FORMATION) + 1), "position": FORMATION,
                         "playerid": players.index.to_numpy()[chosen], "overall": overall, "total_overall": overall.sum()})


def strongest_elevens(fact: DataFrame, players: DataFrame, years: DataFrame, positions: DataFrame) -> DataFrame:
    """The eleven with the greatest total rating of each year and nationality that can fill every slot.

    A player counts once a year, with the best rating of all rows, and can play every position that a
    row names. For each position only the best eleven players matter, since ten others at most are
    taken elsewhere, so the choice for one nation is small however many players it has.
    """
    known = positions.where(F.col("position").isin(*FORMATION))
    rated = (fact.join(checked_broadcast(years.where("year is not null").distinct()), "yearid")
             .groupBy("year", "playerid")
             .agg(F.max("overall").alias("overall"),
                  F.array_distinct(F.concat(F.collect_set("positionid"), F.collect_set("bestpositionid"))).alias("ids")))
    nations = players.where("nationality is not null").select("playerid", "nationality").distinct()
    able = (rated.where("overall is not null").join(nations, "playerid").withColumn("positionid", F.explode("ids"))
            .join(checked_broadcast(known), "positionid"))
    best = Window.partitionBy("year", "nationality", "position").orderBy(F.desc("overall"), "playerid")
    return (able.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= len(FORMATION))
            .select("year", "nationality", "position", "playerid", "overall")
            .groupBy("year", "nationality").applyInPandas(_eleven, ELEVENS))


def skill_values(fact: DataFrame, years: DataFrame, year: int) -> DataFrame:
    """``playerid`` and ``skills``: each player's skills in ``year``.

    A player has the greatest value of each skill; the other players' mean stands in for a missing
    one, and a skill that nobody has is left out.
    """
    rows = fact.join(checked_broadcast(years.where(F.col("year") == year).select("yearid").distinct()), "yearid")
    skills = rows.groupBy("playerid").agg(*[F.max(s).alias(s) for s in SKILLS])
    means = skills.agg(*[F.avg(s).alias(s) for s in SKILLS]).first().asDict()
    values = F.array(*[F.coalesce(s, F.lit(m)) for s, m in means.items() if m is not None])
    return skills.select("playerid", values.cast("array<double>").alias("skills"))


def skill_shapes(fact: DataFrame, years: DataFrame, year: int) -> DataFrame:
    """``playerid`` and ``shape``: each player's skills in ``year``, less the player's own mean."""
    own_mean = F.aggregate("skills", F.lit(0.0), lambda total, x: total + x) / F.size("skills")
    return (skill_values(fact, years, year).withColumn("m", own_mean)
            .select("playerid", F.transform("skills", lambda x: x - F.col("m")).alias("shape")))


def playing_styles(shapes: DataFrame, styles: int = STYLES, seeds: tuple[int, ...] = SEEDS) -> DataFrame:
    """``playerid``, ``style`` from 1 and ``distance`` to the mean shape of the style's players.

    With no more different shapes than ``styles``, each is a style.
    """
    shapes = stored_columns(shapes)
    kinds = shapes.select("shape").distinct().limit(styles + 1).collect()
    if len(kinds) <= styles:
        numbered = shapes.sparkSession.createDataFrame(
            [(r["shape"], i) for i, r in enumerate(kinds, 1)], "shape array<double>, style int")
        return shapes.join(F.broadcast(numbered), "shape").select("playerid", "style", F.lit(0.0).alias("distance"))
    vectors = shapes.withColumn("features", array_to_vector("shape")).persist()
    models = [KMeans(k=styles, seed=seed, maxIter=60, tol=0.01, initSteps=5).fit(vectors) for seed in seeds]
    best = min(models, key=lambda m: m.summary.trainingCost)
    grouped = best.transform(vectors).select("playerid", "shape", (F.col("prediction") + 1).alias("style"))
    centres = grouped.groupBy("style").agg(F.array(*[F.avg(F.col("shape")[i]) for i in range(len(kinds[0]["shape"]))]).alias("c"))
    squares = F.zip_with("shape", "c", lambda x, c: (x - c) * (x - c))
    result = stored_columns(grouped.join(F.broadcast(centres), "style").select(
        "playerid", "style", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("distance")))
    vectors.unpersist()
    return result


def national_elevens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest possible eleven of each nation and edition."""
    return strongest_elevens(*[read_table(spark, tables_dir, name)
                               for name in ("factplayerstats", "dimplayer", "dimyear", "dimposition")])


def player_styles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All players of 2022 in eight playing styles, whatever their level."""
    return playing_styles(skill_shapes(read_table(spark, tables_dir, "factplayerstats"),
                                       read_table(spark, tables_dir, "dimyear"), 2022))
