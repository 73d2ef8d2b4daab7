"""Best-fit packing of tokenised documents into sequences of fixed length.

Only the number of pieces of each length matters for a plan, so the plan is made from a
table of at most ``capacity`` counts. Sets of one or two pieces that dominate every other
way to fill a sequence around a piece are fixed first (after Martello and Toth), which
shrinks the instance; best-fit decreasing packs what remains. The plan then gives the n-th
piece of each length its place.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.llm.common import read_table, stored

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Memory for the words whose ids a worker remembers before it starts anew, and about what a word takes besides its text.
REMEMBERED_BYTES, WORD_BYTES = 100_000_000, 200
# Words in one call of the tokenizer, whose answers take many times their size.
CALL_WORDS = 10_000
# Texts of so many characters together have their new words found at once.
RUN_CHARS = 1_000_000
# Pieces of one length are numbered in so many groups, by hash.
NUMBERING_GROUPS = 256

# Special tokens, and separators that Python splits at but the tokenizer does not.
_NEEDS_WHOLE = re.compile("<\\||[\x1c-\x1f]")
PIECES = "doc_id long, piece int, start long, length long, ids array<int>"


class WordTokenizer:
    """Ids of texts by a tokenizer that never joins words across white space.

    Each different word is tokenised once and remembered, which gives the same ids as
    the whole text because white space always ends a token.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield struct.pack(f"<{len(found.ids)}I", *found.ids)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids, each as four little-endian bytes. The new words of all texts are tokenised together."""
        split = [None if _NEEDS_WHOLE.search(text) else text.split() for text in texts]
        words = set(chain.from_iterable(own for own in split if own))
        if self.size > REMEMBERED_BYTES:
            self.known.clear()
            self.size = 0
        new = list(words.difference(self.known))
        for at in range(0, len(new), CALL_WORDS):
            call = new[at:at + CALL_WORDS]
            self.known.update(zip(call, self._ids(call), strict=True))
        self.size += sum(map(len, new)) + WORD_BYTES * len(new)
        for text, own in zip(texts, split, strict=True):
            yield next(self._ids([text])) if own is None else b"".join(map(self.known.__getitem__, own))


def text_runs(texts: Iterator[str], most: int = RUN_CHARS) -> Iterator[list[str]]:
    """The texts in lists of about ``most`` characters; a longer text is in a list with what came before it."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


_tokenizers: dict[str, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """The pieces of each document of ``docs`` (``doc_id``, ``text``): its ids and an end id.

    A document longer than ``capacity`` is cut into full pieces and a last, shorter one.
    NULL and empty texts hold the end id alone. ``ids`` has the piece's tokens.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _tokenizers:
            _tokenizers[tokenizer_path] = WordTokenizer(tokenizer_path)
        encode = _tokenizers[tokenizer_path].encode
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        for batch in batches:
            docs_left = iter(batch.column(0).to_pylist())
            # A run's pieces leave at once, so memory follows the runs and the longest text.
            for run in text_runs(text.as_py() or "" for text in batch.column(1)):
                out, tokens = [], []
                for ids in encode(run):
                    ids, doc = ids + end, next(docs_left)
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        out.append((doc, piece, at // 4, len(part) // 4))
                        tokens.append(part)
                columns = list(zip(*out, strict=True))
                ends = np.cumsum([0, *columns[3]]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(tokens), "<i4")))
                yield pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)), ids],
                                                 ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


Pattern = tuple[tuple[int, int], ...]  # (length, times) of the pieces in a sequence


def _nothing_better(counts: np.ndarray, room: int, best: int) -> bool:
    """True if no two or more pieces fill ``room`` better than the single piece ``best``."""
    small = np.repeat(*(lambda at: (at, np.minimum(counts[at], 3)))(np.flatnonzero(counts)[:3]))[:3]
    if len(small) < 2 or small[:2].sum() > room or best == room:
        return True
    if len(small) == 3 and small.sum() <= room:
        return False
    sizes = np.flatnonzero(counts[:room + 1])
    partner = np.searchsorted(sizes, room - sizes, "right") - 1
    fits = (partner >= 0) & ((sizes[partner] != sizes) | (counts[sizes] > 1))
    sums = (sizes + sizes[partner])[fits]
    # A length that is its own only partner may still go with the next smaller one.
    alone = (partner > 0) & ~fits
    sums = np.append(sums, sizes[alone] + sizes[partner[alone] - 1])
    return not len(sums) or sums.max() <= best


def fix_dominating(counts: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Takes pieces out of ``counts`` whose best company is certain, and returns their sequences.

    A piece goes alone if nothing fits beside it. It goes with the largest piece that fits
    if no other company holds more: whatever else could share its sequence then fits where
    that larger piece would have been, so some best packing has this pair.
    """
    fixed = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            others = np.flatnonzero(counts[:capacity - length + 1])
            best = int(others[-1]) if len(others) else 0
            certain = not best or _nothing_better(counts, capacity - length, best)
            counts[length] += 1
            if not certain:
                break
            if not best:
                times, pattern = int(counts[length]), ((length, 1),)
            elif best == length:
                times, pattern = int(counts[length]) // 2, ((length, 2),)
            else:
                times, pattern = int(min(counts[length], counts[best])), ((length, 1), (best, 1))
            # With copies left, the answer can change once the pieces that it rests on run out.
            for size, each in pattern:
                counts[size] -= each * times
            fixed.append((pattern, times))
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Best-fit decreasing over counts of lengths; equal sequences are handled together."""
    free: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    has_room = np.zeros(capacity + 1, bool)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            rooms = np.flatnonzero(has_room[length:])
            if len(rooms):
                room = length + int(rooms[0])
                pattern, times = free[room].pop()
                has_room[room] = bool(free[room])
                each = min(room // length, max(1, left // times))
                used = min(times, left // each)
                if used < times:
                    free[room].append((pattern, times - used))
                    has_room[room] = True
            else:
                room, pattern = capacity, ()
                each = min(capacity // length, left)
                used = left // each
            left -= each * used
            free[room - each * length].append((pattern + ((length, each),), used))
            has_room[room - each * length] = True
    return [x for group in free.values() for x in group]


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, as rows (length, first, last, sequence, width, offset).

    Piece number n of a length, ``first <= n < last``, goes to sequence ``sequence +
    (n - first) % width`` at ``offset + (n - first) // width * length``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns = fix_dominating(left, capacity) + best_fit(left, capacity)
    used: dict[int, int] = defaultdict(int)
    slots, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for length, each in pattern:
            slots.append((length, used[length], used[length] + each * times, sequence, times, offset))
            used[length] += each * times
            offset += each * length
        sequence += times
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length``).

    ``pieces`` is read several times, so it should be a stored table. Repeated rows each
    get a place of their own. The counts that reach the driver and the plan that is
    broadcast are bounded by ``capacity``, however many pieces there are.
    """
    spark = pieces.sparkSession
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_GROUPS)).cast("int")
    pieces = pieces.withColumn("_group", group)
    sizes = pieces.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    counts = {int(r["length"]): r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = spark.createDataFrame(plan_packing(counts, capacity) or [(0,) * 6],
                                  "_length long, _first long, _last long, _sequence long, _width long, _offset long")
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = (pieces.withColumn("_number", F.row_number().over(within) - 1)
                .join(starts, ["length", "_group"]).withColumn("_number", F.col("_number") + F.col("_start")))
    place = F.col("_number") - F.col("_first")
    return (numbered.join(F.broadcast(slots), (F.col("length") == F.col("_length"))
                          & (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_last")))
            .withColumn("sequence_id", F.col("_sequence") + place % F.col("_width"))
            .withColumn("offset", F.col("_offset") + F.floor(place / F.col("_width")) * F.col("length"))
            .drop("_group", "_number", "_start", *slots.columns))


def tokenizer_file(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def ids_crc32(ids: str) -> Column:
    """CRC-32 of a piece's ids as little-endian unsigned 32-bit numbers."""

    @F.arrow_udf("long")
    def of(pieces: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(piece.values.to_numpy().astype("<u4")) for piece in pieces], pa.int64())

    return of(ids)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with a checksum of their ids and their places in sequences of 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = token_pieces(docs, tokenizer_file()).withColumn("ids_crc32", ids_crc32("ids")).drop("ids")
    packed = pack_pieces(stored(pieces))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
