"""Approximate nearest neighbours by an inverted multi-index.

The two halves of a vector are quantised separately, so ``k`` centroids a half make
``k * k`` cells. A query visits cells in order of the summed distance of its halves to the
two centroids, found with a heap, until they hold a given share of the table; the entries
of those cells are reranked by their exact distance.

Neighbouring cells lie together in tiles of bounded size. A query goes to the tiles that
hold cells it visits, and meets only the entries of those cells there.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.llm.common import mixed, read_table, stored

CENTROIDS = 64
# Vectors that the centroids are fitted on, on average, at most. Every vector is indexed.
FITTING_ROWS = 10_000
# Share of the table in the cells that a query visits. The check tables' vectors are close
# to uniform on a sphere, where 0.9 of the true neighbours need nearly half of the rows.
VISITED_SHARE = 0.5
# Bytes of a tile's vectors, and of the distances worked out at a time, at most.
TILE_BYTES = 1 << 25
FOUND = "query_id long, vec_id long, score double"
TILED = "tile int, asks boolean, vec_id long, vector array<double>, cells array<int>"


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared.

    Rows with a NULL id or vector, a NULL, infinite or NaN component, or only zeros take
    no part. Rows repeated whole count once.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select("vec_id", vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & sound
                   & F.exists("vector", lambda x: x != 0)))


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] + (y * y).sum(1)[None] - 2 * x @ y.T


def fit_centroids(x: np.ndarray, k: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """k-means centroids of the rows of ``x``; fewer than ``k`` if it has fewer different rows."""
    x = np.unique(x, axis=0)
    centres = x[np.random.default_rng(seed).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = _squares(x, centres).argmin(1)
        n = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def cells_of(x: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    half = first.shape[1]
    return _squares(x[:, :half], first).argmin(1) * len(second) + _squares(x[:, half:], second).argmin(1)


def visited_cells(to_first: np.ndarray, to_second: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells by rising summed distance until they hold ``enough`` entries; empty cells are passed over."""
    a, b = np.argsort(to_first), np.argsort(to_second)
    rise_a, rise_b = to_first[a].tolist(), to_second[b].tolist()
    a, b, width, sizes = a.tolist(), b.tolist(), len(b), sizes.tolist()
    heap, reached, got, out = [(rise_a[0] + rise_b[0], 0, 0)], [0] * len(a), 0, []
    while heap and got < enough:
        _, i, j = heapq.heappop(heap)
        reached[i] = j + 1
        cell = a[i] * width + b[j]
        if sizes[cell]:
            out.append(cell)
            got += sizes[cell]
        # A pair enters once both pairs before it have been left.
        if i + 1 < len(a) and reached[i + 1] == j:
            heapq.heappush(heap, (rise_a[i + 1] + rise_b[j], i + 1, j))
        if j + 1 < width and (i == 0 or reached[i - 1] > j + 1):
            heapq.heappush(heap, (rise_a[i] + rise_b[j + 1], i, j + 1))
    return out


def _nearest(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best rows of each query, by score and then id, without repeated ids."""
    order = np.lexsort((scores, ids, query))
    first = np.ones(len(order), bool)
    first[1:] = (query[order][1:] != query[order][:-1]) | (ids[order][1:] != ids[order][:-1])
    order = order[first]
    order = order[np.lexsort((ids[order], scores[order], query[order]))]
    starts = np.searchsorted(query[order], query[order], "left")
    return order[np.arange(len(order)) - starts < k]


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class MultiIndex:
    """Centroids for the two halves of vectors of each length, and the tiles that hold their cells.

    Vectors of a length that the fitting sample lacks share one cell.
    """

    def __init__(self, fitted: list[list[float]], k: int) -> None:
        by_width = defaultdict(list)
        for vector in fitted:
            by_width[len(vector)].append(vector)
        self.centroids = {width: tuple(fit_centroids(x, k) if x.shape[1] else np.zeros((1, 0))
                                       for x in np.split(np.array(rows), [max(1, width // 2)], axis=1))
                          for width, rows in by_width.items()}
        self.sizes: dict[int, np.ndarray] = {}
        self.tiles: dict[int, np.ndarray] = {}
        self.tile_count = 0

    def halves(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        half = max(1, width // 2)
        return self.centroids.get(width, (np.zeros((1, half)), np.zeros((1, width - half))))

    def lay_tiles(self, sizes: dict[tuple[int, int], int], tiles: int) -> None:
        """Puts the cells of ``sizes`` (by length and cell) in about ``tiles`` tiles or more, in their order.

        A cell larger than a tile gets several, and its entries are dealt to them by id.
        """
        total = sum(sizes.values())
        for width in sorted({width for width, _ in sizes}):
            first, second = self.halves(width)
            own = np.zeros(len(first) * len(second), np.int64)
            for (other, cell), n in sizes.items():
                if other == width:
                    own[cell] = n
            most = max(1, min(TILE_BYTES // (8 * width), -(-total // tiles)))
            span, filled = np.zeros((len(own), 2), np.int64), 0
            for cell in np.flatnonzero(own).tolist():
                if filled and filled + own[cell] > most:
                    self.tile_count, filled = self.tile_count + 1, 0
                parts = -(-int(own[cell]) // most)
                span[cell] = self.tile_count, parts
                filled += int(own[cell])
                if parts > 1:
                    self.tile_count, filled = self.tile_count + parts, 0
            self.tile_count += filled > 0
            self.sizes[width], self.tiles[width] = own, span

    def tiles_to_visit(self, vector: np.ndarray, share: float, least: int) -> dict[int, list[int]]:
        """The visited cells of a query by the tile that holds them."""
        first, second = self.halves(len(vector))
        sizes, span, half = self.sizes[len(vector)], self.tiles[len(vector)], first.shape[1]
        enough = max(int(np.ceil(share * sizes.sum())), least)
        out = defaultdict(list)
        for cell in visited_cells(_squares(vector[None, :half], first)[0], _squares(vector[None, half:], second)[0],
                                  sizes, enough):
            start, parts = span[cell].tolist()
            for tile in range(start, start + parts):
                out[tile].append(cell)
        return out


class Tile:
    """The entries of one tile, by cell."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, cells: np.ndarray) -> None:
        order = np.lexsort((ids, cells))
        self.ids, self.vectors = ids[order], vectors[order]
        self.cells, starts = np.unique(cells[order], return_index=True)
        self.bounds = np.append(starts, len(ids))
        self.by_id = np.argsort(self.ids, kind="stable")
        self.sorted_ids = self.ids[self.by_id]
        self.firsts = np.flatnonzero(np.append(True, np.diff(self.sorted_ids) != 0))

    def nearest(self, ids: np.ndarray, q: np.ndarray, visits: list[np.ndarray],
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` nearest entries of each query's visited cells: query ids, entry ids and distances."""
        asked = np.zeros((len(ids), len(self.cells)), bool)
        for row, cells in zip(asked, visits, strict=True):
            row[np.isin(self.cells, cells)] = True
        rough = np.full((len(ids), len(self.ids)), np.inf)
        for cell in range(len(self.cells)):
            rows, (start, end) = np.flatnonzero(asked[:, cell]), self.bounds[cell:cell + 2]
            if len(rows):
                rough[rows, start:end] = _squares(q[rows], self.vectors[start:end])
        # A row is no candidate for its own id.
        own = np.searchsorted(self.sorted_ids, ids, "left"), np.searchsorted(self.sorted_ids, ids, "right")
        for row in np.flatnonzero(own[0] < own[1]):
            rough[row, self.by_id[own[0][row]:own[1][row]]] = np.inf
        # An id with several vectors takes one place, by its nearest.
        best = (rough if len(self.firsts) == len(self.ids)
                else np.minimum.reduceat(rough[:, self.by_id], self.firsts, axis=1))
        last = min(k, len(self.firsts)) - 1
        edge = np.partition(best, last, axis=1)[:, last]
        # Products round differently from differences, so near ties stay in.
        margin = 1e-9 * (1 + (q * q).sum(1) + (self.vectors ** 2).sum(1).max())
        i, j = np.nonzero((rough < np.inf) & (rough <= (edge + margin)[:, None]))
        exact = np.concatenate([np.sqrt(((q[i[s:s + 65536]] - self.vectors[j[s:s + 65536]]) ** 2).sum(1))
                                for s in range(0, len(i), 65536)] or [np.zeros(0)])
        kept = _nearest(i, self.ids[j], exact, k)
        return ids[i[kept]], self.ids[j[kept]], exact[kept]


def _search_tiles(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Answers the queries of each tile; rows come by tile, its entries before its queries."""
    current, entries, tile = None, [], None
    for batch in batches:
        tiles, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        turns = np.flatnonzero((tiles[1:] != tiles[:-1]) | (asks[1:] != asks[:-1])) + 1
        for start, end in zip([0, *turns], [*turns, len(batch)], strict=True):
            if start == end:
                continue
            if tiles[start] != current:
                current, entries, tile = tiles[start], [], None
            part = batch.slice(start, end - start)
            width = len(part.column(3)[0])
            ids, vectors = part.column(2).to_numpy(), _vectors(part.column(3), width)
            if not asks[start]:
                entries.append((ids, vectors, part.column(4).flatten().to_numpy()))
                continue
            if entries:
                tile, entries = Tile(*map(np.concatenate, zip(*entries, strict=True))), []
            if tile is None:  # A part of a large cell to which no entry was dealt.
                continue
            step = max(1, TILE_BYTES // (8 * len(tile.ids)))
            for at in range(0, len(ids), step):
                visits = [cells.values.to_numpy() for cells in part.column(4)[at:at + step]]
                found = tile.nearest(ids[at:at + step], vectors[at:at + step], visits, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])


def nearest_neighbours(table: DataFrame, is_query, k: int = 10, centroids: int = CENTROIDS,
                       visited_share: float = VISITED_SHARE) -> DataFrame:
    """The ``k`` nearest rows found for each row where the condition ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean
    distance; ties go to the smaller id. A row is no candidate for its own id, and vectors
    are compared with those of their own length. A query visits cells that hold
    ``visited_share`` of these, and at least a hundred rows for each neighbour wanted.
    """
    spark = table.sparkSession
    vectors = usable_vectors(table)
    share = min(1.0, FITTING_ROWS / max(1, vectors.count()))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) < F.lit(share * 1_000_003))
    index = MultiIndex([r["vector"] for r in sample.distinct().select("vector").collect()], centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column(1).value_lengths().to_numpy()
            cells = np.zeros(len(batch), np.int32)
            for width in np.unique(widths).tolist():
                rows = np.flatnonzero(widths == width)
                cells[rows] = cells_of(_vectors(batch.column(1).take(pa.array(rows)), width), *index.halves(width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], ["vec_id", "vector", "cell"])

    indexed = stored(vectors.distinct().mapInArrow(assign, "vec_id long, vector array<double>, cell int"))
    sizes = indexed.groupBy(F.size("vector").alias("width"), "cell").count().collect()
    parallel = spark.sparkContext.defaultParallelism
    index.lay_tiles({(r["width"], r["cell"]): r["count"] for r in sizes}, 2 * parallel)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, cells = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            spans = [index.tiles[width][cell] for width, cell in
                     zip(batch.column(1).value_lengths().to_pylist(), cells, strict=True)]
            spans = np.array(spans, np.int64).reshape(-1, 2)
            tiles = spans[:, 0] + (mixed(ids.astype(np.uint64)) % spans[:, 1].astype(np.uint64)).astype(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32)), pa.array(cells))
            yield _tiled(tiles, False, batch.column(0), batch.column(1), lists)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A query meets many tiles, so few at a time are copied for theirs.
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                visits = [(row, tile, cells) for row, vector in enumerate(part.column(1))
                          for tile, cells in index.tiles_to_visit(vector.values.to_numpy(), visited_share,
                                                                  100 * k).items()]
                rows, tiles, cells = zip(*visits, strict=True)
                copies = part.take(pa.array(rows))
                yield _tiled(np.array(tiles), True, copies.column(0), copies.column(1),
                             pa.array(cells, pa.list_(pa.int32())))

    queries = indexed.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    tiled = (indexed.mapInArrow(deal, TILED).unionByName(queries.mapInArrow(ask, TILED))
             .repartition(max(1, index.tile_count), "tile").sortWithinPartitions("tile", "asks"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (tiled.mapInArrow(lambda batches: _search_tiles(batches, k), FOUND).repartition("query_id")
            .groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _tiled(tiles: np.ndarray, asks: bool, ids: pa.Array, vectors: pa.Array, cells: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(tiles.astype(np.int32)), pa.array(np.full(len(tiles), asks)), ids,
                                       vectors, cells], [column.split()[0] for column in TILED.split(", ")])


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth id."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
