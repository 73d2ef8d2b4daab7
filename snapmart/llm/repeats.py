"""Removal of long passages that repeat anywhere in a corpus.

A passage of ``length`` bytes that also starts elsewhere is removed wherever it stands.
Each such passage is known by its anchor, the byte group in it with the least hash, so
equal passages have equal anchors and meet in the same task. There they go through an
index family: every new batch gets an array of its suffixes, sorted by a hash of their
first ``length`` bytes, is merge-scanned against the arrays there are, and arrays of about
equal size are merged, so each suffix is merged a logarithmic number of times. The passages
of an anchor with very many places are counted by their hashes instead, over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.common import BYTE_VALUES, mixed, read_table, span_hashes, stored, text_blocks
from snapmart.session import stored_columns

LENGTH = 200
ANCHOR_BYTES = 24
# An anchor with more places than this is too much for one task.
MOST_PLACES = 2000
# Different passages that a task counts before it sends them on.
HELD_COUNTS = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def passages(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and row of every passage of ``length`` bytes within one text of a block."""
    sizes = np.diff(offsets)
    counts = np.maximum(0, sizes - length + 1)
    rows = np.repeat(np.arange(len(sizes)), counts)
    starts = np.arange(len(rows)) + np.repeat(offsets[:-1] - (np.cumsum(counts) - counts), counts)
    return starts, span_hashes(BYTE_VALUES[data], starts, starts + length), rows


def repeats_within(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which passages occur again in their own text, and which of those come first there."""
    own = mixed(hashes + rows.astype(np.uint64) * _STEP)
    ordered = np.sort(own)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    repeated, first = np.zeros(len(own), bool), np.zeros(len(own), bool)
    if len(again):
        again = np.unique(again)
        repeated = again[np.minimum(np.searchsorted(again, own), len(again) - 1)] == own
        at = np.flatnonzero(repeated)
        first[at[np.unique(own[at], return_index=True)[1]]] = True
    return repeated, first


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring passages with one anchor: first and last start, anchor hash and row.

    Of a passage that repeats within its text only the first place is listed.
    """
    starts, hashes, rows = passages(data, offsets, length)
    repeated, first = repeats_within(hashes, rows)
    starts, rows = starts[~repeated | first], rows[~repeated | first]
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64), rows
    group = min(ANCHOR_BYTES, length)
    places = np.arange(len(data) - group + 1)
    grams = span_hashes(BYTE_VALUES[data], places, places + group)
    # The least upper half of a hash wins, and the leftmost of equal ones.
    least = (grams >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
    width, want = 1, length - group + 1
    while 2 * width <= want:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    anchors = np.minimum(least[starts], least[starts + want - width]) & np.uint64(0xFFFFFFFF)
    new = np.ones(len(starts), bool)
    new[1:] = (starts[1:] != starts[:-1] + 1) | (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    begins = np.flatnonzero(new)
    return (starts[begins], starts[np.append(begins[1:], len(starts)) - 1],
            grams[anchors[begins].astype(np.int64)], rows[begins])


def wanted_runs(batch: pa.RecordBatch, length: int, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """The runs with a ``wanted`` anchor, for each block of ``row`` and ``text``.

    ``wanted`` is sorted and not empty; without it, the anchors wanted of each text are in a third column.
    Yields the block's bytes and offsets, and each run's first and last start, anchor hash, row key and place in its text.
    """
    ids = batch.column(0).to_numpy()
    for first, data, offsets in text_blocks(batch.column(1)):
        lows, highs, keys, rows = anchored_runs(data, offsets, length)
        if wanted is None:
            edges = np.searchsorted(rows, np.arange(len(offsets)))
            own = [batch.column(2)[first + k].values.to_numpy().view(np.uint64) for k in range(len(offsets) - 1)]
            chosen = np.concatenate([a + np.flatnonzero(np.isin(keys[a:b], some))
                                     for a, b, some in zip(edges[:-1], edges[1:], own, strict=True)])
        else:
            chosen = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys)
        lows, rows = lows[chosen], rows[chosen]
        yield data, offsets, lows, highs[chosen], keys[chosen], ids[first + rows], lows - offsets[rows]


def joined_spans(owner: np.ndarray, place: np.ndarray, length: int) -> pa.RecordBatch:
    """Passages at ``place`` in ``owner`` as spans, one for neighbouring places."""
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(owner))[:len(begins)] - 1
    return pa.RecordBatch.from_arrays([pa.array(owner[begins]), pa.array(place[begins]), pa.array(place[ends] + length)],
                                      ["owner", "start", "end"])


def repeats_by_count(texts: DataFrame, wanted: np.ndarray, length: int, groups: int) -> DataFrame:
    """``owner``, ``start`` and ``end`` of the repeated passages of ``texts`` (``row``, ``text``) with a ``wanted`` anchor.

    Texts are read where they are and not sent.
    Counts are added up before they are sent, and each of the ``groups`` of texts gets the
    hash of a repeated passage once, so a passage in very many texts is no burden to a task.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Texts of one task make a group, so most of a passage's places are counted where they are.
        part = TaskContext.get().partitionId() % groups
        for batch in batches:
            for data, _, lows, highs, _, owners, places in wanted_runs(batch, length, wanted):
                counts = highs - lows + 1
                starts = np.arange(counts.sum()) + np.repeat(lows - np.cumsum(counts) + counts, counts)
                hashes = span_hashes(BYTE_VALUES[data], starts, starts + length)
                own = [x.tobytes() for x in np.split(hashes, np.cumsum(counts)[:-1])] if len(lows) else []
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(owners), part, np.int32)), pa.array(owners),
                                                  pa.array(places), pa.array(own, pa.binary())],
                                                 ["part", "owner", "start", "hashes"])

    def summed(part: np.ndarray, hashes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.lexsort((hashes, part))
        part, hashes = part[order], hashes[order]
        new = np.ones(len(part), bool)
        new[1:] = (part[1:] != part[:-1]) | (hashes[1:] != hashes[:-1])
        at = np.flatnonzero(new)
        return part[at], hashes[at], np.add.reduceat(n[order], at) if len(at) else n

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        held = nothing
        for batch in batches:
            own = batch.column(1).to_pylist()
            part = np.repeat(batch.column(0).to_numpy(), [len(x) // 8 for x in own])
            hashes = np.frombuffer(b"".join(own), np.int64)
            new = summed(part, hashes, np.ones(len(part), np.int64))
            held = summed(*map(np.append, held, new))
            if len(held[0]) > HELD_COUNTS:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["part", "hash", "n"])
                held = nothing
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["part", "hash", "n"])

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, listed, known = None, [], None
        for batch in batches:
            parts = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)] if len(parts) else [0]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if parts[a] != part:
                    part, listed, known = parts[a], [], None
                # A group's repeated hashes come before its texts.
                first = b - a - batch.column(1).slice(a, b - a).null_count
                if first:
                    listed.append(batch.column(1).slice(a, first).to_numpy())
                if first == b - a or not listed:
                    continue
                known = np.sort(np.concatenate(listed)) if known is None else known
                owner, start = (batch.column(k).slice(a + first, b - a - first).to_numpy() for k in (2, 3))
                own = batch.column(4).slice(a + first, b - a - first).to_pylist()
                counts = np.array([len(x) // 8 for x in own])
                hashes = np.frombuffer(b"".join(own), np.int64)
                places = np.arange(len(hashes)) + np.repeat(start - np.cumsum(counts) + counts, counts)
                again = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
                yield joined_spans(np.repeat(owner, counts)[again], places[again], length)

    runs = stored(texts.mapInArrow(hashed, "part int, owner long, start long, hashes binary"))
    again = (runs.select("part", "hashes").mapInArrow(counted, "part int, hash long, n long")
             .groupBy("hash", "part").agg(F.sum("n").alias("n"))
             .groupBy("hash").agg(F.sum("n").alias("n"), F.collect_list("part").alias("parts")).where("n > 1")
             .select(F.explode("parts").alias("part"), "hash"))
    return (again.unionByName(runs, allowMissingColumns=True).select("part", "hash", "owner", "start", "hashes")
            .repartition(groups, "part").sortWithinPartitions("part", F.col("hash").isNull())
            .mapInArrow(chosen, "owner long, start long, end long"))


class SuffixLevels:
    """Sorted arrays of suffixes, by the hash of their first bytes, in geometrically growing sizes."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.matched = np.zeros(0, bool)

    def add(self, hashes: np.ndarray) -> None:
        """Takes in a batch, whose suffixes get the next numbers, and marks what matches anything so far."""
        first = len(self.matched)
        self.matched = np.append(self.matched, np.zeros(len(hashes), bool))
        keys, at, of, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        for old, numbers in self.levels:
            place = np.minimum(np.searchsorted(old, keys), len(old) - 1)
            same = old[place] == keys
            counts[same] += 1
            self.matched[numbers[place[same]]] = True
        self.matched[first:] = (counts > 1)[of]
        if len(keys):
            self.levels.append((keys, at + first))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (a, m), (b, n) = self.levels.pop(), self.levels.pop()
            keys, numbers = np.append(b, a), np.append(n, m)
            # Equal suffixes have marked each other, so one of them stands for both.
            keys, at = np.unique(keys, return_index=True)
            self.levels.append((keys, numbers[at]))


def _cut(text: bytes, spans: list[tuple[int, int]], length: int) -> tuple[bytes, list[dict[str, int]]]:
    data = np.frombuffer(text, np.uint8)
    change = np.zeros(len(data) + 1, np.int64)
    starts, hashes, rows = passages(data, np.array([0, len(data)]), length)
    own = starts[repeats_within(hashes, rows)[0]]
    ends = own + length
    if spans:
        listed = np.array(spans, np.int64)
        own, ends = np.append(own, listed[:, 0]), np.append(ends, listed[:, 1])
    np.add.at(change, own, 1)
    np.add.at(change, ends, -1)
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
    return data[~gone].tobytes(), [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def remove_repeats(docs: DataFrame, length: int = LENGTH, most_places: int = MOST_PLACES) -> DataFrame:
    """``doc_id``, the ``kept`` bytes and the ``removed`` spans (``start``, ``end``, in bytes) for each row of ``docs``.

    A byte goes if a passage of ``length`` bytes that covers it also starts at any other place
    of any text; passages never cross texts and are judged on the texts as given. NULL is an
    empty text. Rows repeated whole are texts of their own. Passages are compared by 64-bit
    hashes.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Rows repeated whole share this key, and so the passages to cut, which are the same.
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, offsets in text_blocks(batch.column(1)):
                _, _, keys, rows = anchored_runs(data, offsets, length)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids[first + rows])],
                                                 ["key", "owner"])

    found = stored_columns(texts.select("row", "text").mapInArrow(anchors, "key long, owner long"))
    shared = stored(found.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    # One anchor for every ``most_places`` places at most, so there are few of these.
    crowded = shared.where(F.col("n") > most_places).select("key").toArrow()["key"].to_numpy()
    placed = texts.repartition(parts, "row")

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, _, lows, highs, keys, owners, places in wanted_runs(batch, length):
                around = [data[a:b + length].tobytes() for a, b in zip(lows, highs, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(owners), pa.array(places), pa.array(around, pa.binary())],
                    ["key", "row", "start", "context"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, owners, places = SuffixLevels(), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            context = batch.column(3).cast(pa.large_binary())
            offsets = np.frombuffer(context.buffers()[1], np.int64)[context.offset:context.offset + len(context) + 1]
            data = np.frombuffer(context.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
            offsets = offsets - offsets[0]
            starts, hashes, rows = passages(data, offsets, length)
            levels.add(hashes)
            owners.append(batch.column(1).to_numpy()[rows])
            places.append(batch.column(2).to_numpy()[rows] + starts - offsets[rows])
        owner, place = np.concatenate(owners)[levels.matched], np.concatenate(places)[levels.matched]
        yield joined_spans(owner, place, length)

    by_text = (found.join(shared.where(F.col("n") <= most_places), "key", "left_semi")
               .groupBy("owner").agg(F.collect_set("key").alias("keys")))
    # With all columns of ``placed``, so that Spark sends the texts once, for this step and for the cuts.
    anchored = placed.join(by_text, placed["row"] == by_text["owner"]).select("row", "text", "keys", "doc_id")
    matched = (anchored.mapInArrow(contexts, "key long, row long, start long, context binary")
               .repartition(parts, "key").mapInArrow(match, "owner long, start long, end long"))
    if len(crowded):
        wanted = np.sort(crowded.view(np.uint64))
        matched = matched.union(repeats_by_count(texts.select("row", "text"), wanted, length, parts))
    spans = matched.groupBy("owner").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    @F.arrow_udf("kept binary, removed array<struct<start:long,end:long>>")
    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for one, own in zip(text, spans, strict=True):
            listed = own.values if own.is_valid else None
            pairs = [] if listed is None else np.stack([listed.field(0).to_numpy(), listed.field(1).to_numpy()], 1).tolist()
            rows.append(_cut(one.as_py().encode(), pairs, length))
        kept, removed = list(zip(*rows, strict=True)) or [[]] * 2
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, spans_type)], ["kept", "removed"])

    return (placed.join(spans, placed["row"] == spans["owner"], "left")
            .select("doc_id", cut("text", "spans").alias("c")).select("doc_id", "c.*"))


def removal_digests(cut: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` for each row of ``remove_repeats``."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return (cut.withColumn("n_removed", removed)
            .select("doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
                    F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of what is left of every document without passages of 200 bytes that also stand elsewhere."""
    return removal_digests(remove_repeats(read_table(spark, tables_dir, "documents")))
