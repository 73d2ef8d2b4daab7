"""Replacements for a player: the other players with the most similar skills.

Some players serve as landmarks, and every player belongs to the nearest one. A player is
compared with those of the nearest landmarks only, so the work per player hardly grows with
the table while landmarks are added, up to four million players.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.plans.scouting import skill_values
from snapmart.session import stored_columns
from snapmart.sources.snapshots import read_table

# Players for each landmark, on average, and landmarks at most.
PLAYERS_PER_LANDMARK, MOST_LANDMARKS = 1000, 4096
# A player is compared with at least so many others, if there are as many. With a tenth of all
# players compared, the distances found were 1% above the smallest ones.
COMPARED = 20_000
# Players of one landmark that a task holds at a time; the landmark's others are in further blocks.
BLOCK_PLAYERS = 4096
# Nearest landmarks that are put in order at first; more only where these hold too few players.
FIRST_LANDMARKS = 64
# Players whose distances to a block are worked out at a time.
STEP = 512
DEALT = "block int, seeks boolean, playerid long, skills array<double>"
SIMILAR = "playerid long, rank int, similar_playerid long, distance double"
FOUND = "playerid long, similar_playerid long, distance double"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(column[0]))


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] + (y * y).sum(1)[None] - 2 * x @ y.T


def _visited(squares: np.ndarray, sizes: np.ndarray, enough: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and landmark of each visit, from the rows' squared distances to all landmarks.

    Landmarks are visited, nearest first, until the ones before hold more than ``enough`` players.
    """
    many = FIRST_LANDMARKS
    while True:
        near = np.argpartition(squares, many, axis=1)[:, :many] if many < len(sizes) else np.arange(len(sizes))[None]
        near = np.broadcast_to(near, (len(squares), near.shape[1]))
        order = np.take_along_axis(near, np.argsort(np.take_along_axis(squares, near, 1), axis=1), 1)
        held = np.cumsum(sizes[order], axis=1)
        if many >= len(sizes) or (held[:, -1] > enough).all():
            rows, places = np.nonzero((held - sizes[order] <= enough) & (sizes[order] > 0))
            return rows, order[rows, places]
        many *= 4


def _closest(ids: np.ndarray, x: np.ndarray, block_ids: np.ndarray, block: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` players of a block that are closest to each of the players ``ids``."""
    squares = _squares(x, block)
    squares[ids[:, None] == block_ids[None]] = np.inf
    best = np.argpartition(squares, min(k, len(block_ids)) - 1, axis=1)[:, :k]
    rows, columns = np.repeat(np.arange(len(ids)), best.shape[1]), best.ravel()
    others = squares[rows, columns] < np.inf
    rows, columns = rows[others], columns[others]
    distance = np.sqrt(((x[rows] - block[columns]) ** 2).sum(1))
    return pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(block_ids[columns]), pa.array(distance)],
                                      ["playerid", "similar_playerid", "distance"])


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Answers the players who seek in each block; rows come by block, its own players first."""
    current, members = None, []
    for batch in batches:
        blocks, seeks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        turns = np.flatnonzero((blocks[1:] != blocks[:-1]) | (seeks[1:] != seeks[:-1])) + 1
        for start, end in zip([0, *turns], [*turns, len(batch)], strict=True):
            if start == end:
                continue
            if blocks[start] != current:
                current, members = blocks[start], []
            ids, x = batch.column(2)[start:end].to_numpy(), _matrix(batch.column(3)[start:end])
            if not seeks[start]:
                members.append((ids, x))
            elif members:
                members = [tuple(map(np.concatenate, zip(*members, strict=True)))]
                for at in range(0, len(ids), STEP):
                    yield _closest(ids[at:at + STEP], x[at:at + STEP], *members[0], k)


def most_similar(players: DataFrame, k: int = 10, compared: int = COMPARED,
                 per_landmark: int = PLAYERS_PER_LANDMARK) -> DataFrame:
    """The ``k`` players most like each of ``players`` (``playerid``, ``skills``), one row each.

    Returns ``playerid``, ``rank`` from 1, ``similar_playerid`` and ``distance``, the Euclidean
    distance of their skills. All others are listed if there are no more than ``k``. Closer
    players can be missed where their landmark is not among the nearest.
    """
    players = stored_columns(players.where("playerid is not null").select(F.col("playerid").cast("long"), "skills"))
    total = players.count()
    wanted = min(MOST_LANDMARKS, -(-total // per_landmark))
    chosen = players.orderBy(F.xxhash64("playerid"), "playerid").limit(wanted).collect()
    if not chosen:
        return players.sparkSession.createDataFrame([], SIMILAR)
    landmarks = np.array([r["skills"] for r in chosen], float)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, STEP) for at in range(0, len(batch), STEP)):
                nearest = _squares(_matrix(part.column(1)), landmarks).argmin(1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(nearest)], ["playerid", "skills", "landmark"])

    settled = stored_columns(players.mapInArrow(settle, "playerid long, skills array<double>, landmark int"))
    sizes = np.zeros(wanted, np.int64)
    for row in settled.groupBy("landmark").count().collect():
        sizes[row["landmark"]] = row["count"]
    blocks = -(-sizes // BLOCK_PLAYERS)
    first_block = np.cumsum(blocks) - blocks

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, STEP) for at in range(0, len(batch), STEP)):
                # The seeker is among the players that a landmark holds, but does not count.
                rows, visited = _visited(_squares(_matrix(part.column(1)), landmarks), sizes, max(compared, k))
                times = blocks[visited]
                rows, first = np.repeat(rows, times), np.repeat(first_block[visited], times)
                block = first + np.arange(len(first)) - np.repeat(np.cumsum(times) - times, times)
                copies = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.astype(np.int32)), pa.array(np.full(len(rows), True)), copies.column(0),
                     copies.column(1)], ["block", "seeks", "playerid", "skills"])

    layout = players.sparkSession.createDataFrame(
        [(i, int(first_block[i]), int(blocks[i])) for i in range(wanted)], "landmark int, first int, blocks int")
    members = settled.join(F.broadcast(layout), "landmark").select(
        (F.col("first") + F.pmod(F.xxhash64("playerid"), F.col("blocks"))).cast("int").alias("block"),
        F.lit(False).alias("seeks"), "playerid", "skills")
    dealt = members.unionByName(players.mapInArrow(seek, DEALT))
    best = Window.partitionBy("playerid").orderBy("distance", "similar_playerid")
    return (dealt.repartition("block").sortWithinPartitions("block", "seeks")
            .mapInArrow(lambda batches: _search(batches, k), FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("playerid", "rank", "similar_playerid", "distance"))


def similar_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten players of 2022 whose skills are most like those of each player."""
    return most_similar(skill_values(read_table(spark, tables_dir, "factplayerstats"),
                                     read_table(spark, tables_dir, "dimyear"), 2022))
