"""Ranked lexical search by dense blocked matrix products.

Documents become tiles of term counts, items become tiles of some items with the compact
vocabulary of just those items. A product of an item tile and a document tile gives all their
scores at once. Weights and impacts are whole numbers held as doubles; a product's vocabulary is
cut so that no sum reaches 2**53, which keeps every score exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.llm.common import BYTE_VALUES, LOWER_ASCII, read_table, span_hashes, stored, text_blocks, word_spans

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IS_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Items searched for in one pass over the documents, and bytes of their texts.
ITEM_BLOCK, BLOCK_BYTES = 2048, 1 << 22
# Terms of the items that make one tile (a longer item is a tile of its own), and columns of one matrix.
TILE_TERMS, TILE_WIDTH = 2048, 4096
# Bytes and rows of a document tile.
TILE_BYTES, TILE_ROWS = 1 << 20, 1024
# Weights of one matrix may add up to twice this for an item: with impacts below a million, under 2**53.
WEIGHT_LIMIT = (1 << 52) // 1_000_000 - 1
TILES = "doc_ids array<long>, n_terms binary, docs binary, terms binary, counts binary"
TYPES = ("<i8", "<i4", "<i4", "<i8")
RANKED = "item_id long, doc_id long, score long"


def _hashes(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, and the hash and row of each term of runs of texts."""
    for first, data, offsets in text_blocks(texts, TILE_BYTES):
        starts, ends, rows = word_spans(data, offsets, _IS_GAP)
        yield first, len(offsets) - 1, span_hashes(BYTE_VALUES[LOWER_ASCII[data]], starts, ends), rows


def document_tiles(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Tiles of documents: lengths, and the counts of the terms whose hash is in the sorted ``vocabulary``."""
    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, TILE_ROWS) for b in batches for at in range(0, len(b), TILE_ROWS)):
            for first, n, hashes, rows in _hashes(batch.column(1)):
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                pairs, counts = np.unique(rows[known] * len(vocabulary) + place[known], return_counts=True)
                columns = [np.bincount(rows, minlength=n), pairs // len(vocabulary), pairs % len(vocabulary), counts]
                ids = batch.column(0).slice(first, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), ids),
                     *(pa.array([c.astype(t).tobytes()], pa.binary()) for c, t in zip(columns, TYPES, strict=True))],
                    ["doc_ids", "n_terms", "docs", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tile, TILES)


def _statistics(tiles: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the documents that hold each term of the vocabulary."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, docs, length = np.zeros(terms, np.int64), 0, 0
        for frame in frames:
            for n, t in zip(frame["n_terms"], frame["terms"], strict=True):
                n = np.frombuffer(n, "<i8")
                docs, length = docs + np.count_nonzero(n), length + int(n.sum())
                held += np.bincount(np.frombuffer(t, "<i4"), minlength=terms)
        some = np.flatnonzero(held)
        yield pd.DataFrame({"term": [-2, -1, *some], "n": [docs, length, *held[some]]})

    found = {r["term"]: r["n"] for r in tiles.select("n_terms", "terms").mapInPandas(count, "term int, n long")
             .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(k, 0) for k in range(terms)], np.int64)


def item_tiles(items: np.ndarray, terms: np.ndarray, times: np.ndarray,
               weights: np.ndarray) -> list[tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """Tiles of items: the items' numbers, and matrices of weights (item by term) with their terms.

    ``items`` (rising), ``terms`` and ``times`` say how often an item holds a term. A term that
    occurs so often that its weight passes the limit is spread over several matrices.
    """
    most = WEIGHT_LIMIT // np.maximum(weights[terms], 1)
    parts = -(-times // most)
    row = np.repeat(np.arange(len(items)), parts)
    part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
    weight = np.minimum(most[row], times[row] - part * most[row]) * weights[terms[row]]
    tile_of = (np.searchsorted(items, items) // TILE_TERMS)[row]
    tiles = []
    for tile in np.unique(tile_of):
        mine = tile_of == tile
        own, item = np.unique(items[row[mine]], return_inverse=True)
        columns, column = np.unique(part[mine] * len(weights) + terms[row[mine]], return_inverse=True)
        highest = np.zeros(len(columns), np.int64)
        np.maximum.at(highest, column, weight[mine])
        # A matrix ends where the highest weights so far fill the limit, at its full width, and at each part.
        ends = np.stack([(np.cumsum(highest) - highest) // WEIGHT_LIMIT, np.arange(len(columns)) // TILE_WIDTH,
                         columns // len(weights)])
        cuts = [0, *(np.flatnonzero(np.diff(ends).any(0)) + 1), len(columns)]
        matrices = []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            inside = (column >= start) & (column < end)
            matrix = np.zeros((len(own), end - start))
            matrix[item[inside], column[inside] - start] = weight[mine][inside]
            matrices.append((columns[start:end] % len(weights), matrix))
        tiles.append((own, matrices))
    return tiles


def _impacts(n_terms: np.ndarray, docs: np.ndarray, counts: np.ndarray, n: int, length: int) -> np.ndarray:
    # Python's whole numbers, as 75 times both counts may pass 64 bits.
    norm = np.array([25 + 75 * x * n // max(length, 1) for x in n_terms.tolist()], np.int64)
    return (1_000_000_000 * counts) // (1000 * counts + 8 * norm[docs])


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, absent: np.ndarray, k: int) -> np.ndarray:
    """Positions of each item's ``k`` best rows: high scores first, then small ids, missing ids last."""
    order = np.lexsort((doc, absent, -score, item))
    starts = np.searchsorted(item[order], item[order], "left")
    return order[np.arange(len(order)) - starts < k]


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The ``k`` best documents of each task's tiles for one block of items."""
    names = sorted({r["item_id"] for r in items}, key=lambda x: (x is None, x or 0))
    number = {name: i for i, name in enumerate(names)}
    items = sorted(items, key=lambda r: number[r["item_id"]])
    hashes = np.concatenate([h for _, _, h, _ in _hashes(pa.array([r["term"] for r in items]))])
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    tiles = stored(document_tiles(docs, vocabulary))
    n, length, held = _statistics(tiles, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(item_tiles(
        np.array([number[r["item_id"]] for r in items]), terms, np.array([r["times"] for r in items]), weights))

    def search(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64) for _ in range(3)] + [np.zeros(0, bool)]
        for tile in (row for frame in frames for row in frame.to_pylist()):
            n_terms, docs_, terms_, counts = (np.frombuffer(tile[c], t) for c, t in zip(
                ("n_terms", "docs", "terms", "counts"), TYPES, strict=True))
            impacts = _impacts(n_terms, docs_, counts, n, length)
            absent = np.array([x is None for x in tile["doc_ids"]])
            ids = np.array([x or 0 for x in tile["doc_ids"]], np.int64)
            for own, matrices in shared.value:
                scores = np.zeros((len(own), len(ids)), np.int64)
                for columns, matrix in matrices:
                    place = np.minimum(np.searchsorted(columns, terms_), len(columns) - 1)
                    inside = columns[place] == terms_
                    dense = np.zeros((len(columns), len(ids)))
                    dense[place[inside], docs_[inside]] = impacts[inside]
                    scores += (matrix @ dense).astype(np.int64)
                # Ties with the last place stay in until ids decide.
                last = max(0, len(ids) - k)
                edge = np.partition(scores, last, axis=1)[:, last]
                i, j = np.nonzero((scores > 0) & (scores >= edge[:, None]))
                kept = [np.concatenate(x) for x in zip(kept, (own[i], scores[i, j], ids[j], absent[j]), strict=True)]
            best = _best(*kept, k)
            kept = [x[best] for x in kept]
        item, score, doc, absent = kept
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[i] for i in item], pa.int64()), pa.array(doc, mask=absent), pa.array(score)],
            ["item_id", "doc_id", "score"])

    return tiles.mapInArrow(search, RANKED)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (``doc_id, text``) that suit each of ``items`` (``item_id, text``) best.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; only scores above 0 count, ties go
    to the smaller id, a missing id comes last. A NULL text has no terms. Texts with one ``item_id``
    make one item, and items repeated whole count once; every row of ``docs`` is a document of its own.
    Items are taken in blocks of bounded size; each block needs one pass over the documents' texts.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    size = items.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    blocks = max(-(-size["n"] // ITEM_BLOCK), -(-(size["bytes"] or 0) // BLOCK_BYTES))
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = (items.select("item_id", F.explode(F.regexp_extract_all(lower, F.lit(TERM_PATTERN), F.lit(0))).alias("term"))
             .groupBy("item_id", "term").agg(F.count("*").alias("times")))
    found = []
    for block in range(blocks):
        rows = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows:
            found.append(_search_block(docs, rows, k))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Two steps, as every task has found k documents for every item.
    some = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(32))).orderBy(*best)
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k)
            .withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*best)))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def benchmark_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to find texts that would leak it into training."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
