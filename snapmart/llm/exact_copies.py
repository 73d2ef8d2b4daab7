"""Exact duplicates by an exchange of Golomb-coded fingerprints.

Every run of rows (a sender) sorts short fingerprints of its texts and sends the gaps between
them, Golomb-coded, to the owners of the fingerprint ranges. An owner answers each sender with
one bit a fingerprint: set if another sender has it too. Only texts whose bit is set are then
shuffled and compared byte by byte, so a fingerprint that two texts share does no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.common import read_table, stored, with_group_values

# Rows of one sender (as a power of two) and fingerprints of one owner; both fit in a task's memory.
SENDER_BITS = 20
OWNER_ROWS = 1 << 21
# Fingerprints are drawn from this many values a row, so about one text in as many is a false suspect.
VALUES_A_ROW = 1024
# The filter that finds the suspects' texts has at most 2**26 bits, in at most 2**20 rows.
FILTER_BITS = 26
DIGESTS = "doc_id long, row long, mark long, sha binary"


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Rising numbers as Golomb-coded gaps: bits of the remainders, quotients in unary, remainders."""
    gaps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    width = max(0, int(np.log2(max(1.0, 0.69 * float(values[-1]) / len(values))))) if len(values) else 0
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    rests = np.empty((len(gaps), width), np.uint8)
    for bit in range(width):
        rests[:, bit] = (gaps >> np.uint64(bit)) & np.uint64(1)
    return width, np.packbits(unary).tobytes(), np.packbits(rests).tobytes()


def golomb_decode(n: int, width: int, unary: bytes, rests: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:n]
    gaps = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1) << np.uint64(width)
    bits = np.unpackbits(np.frombuffer(rests, np.uint8), count=n * width).reshape(n, width)
    for bit in range(width):
        gaps |= bits[:, bit].astype(np.uint64) << np.uint64(bit)
    return np.cumsum(gaps, dtype=np.uint64)


def _by_owner(marks: np.ndarray, values: int, owners: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted different fingerprints of a sender, how often each occurs, and where each owner's begin."""
    prints, times = np.unique(marks.view(np.uint64) % np.uint64(values), return_counts=True)
    span = -(-values // owners)
    return prints, times, np.searchsorted(prints, np.arange(owners + 1, dtype=np.uint64) * np.uint64(span))


def suspects_marked(digests: DataFrame, total: int) -> DataFrame:
    """The rows of ``digests`` with ``suspect``: whether another row may have the same text."""
    values, owners = max(1, total) * VALUES_A_ROW, -(-max(1, total) // OWNER_ROWS)
    sent = digests.withColumn("sender", F.shiftright("row", SENDER_BITS))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def coded(sender: int, marks: list[np.ndarray]) -> pa.RecordBatch:
            prints, _, at = _by_owner(np.concatenate(marks), values, owners)
            rows = [(sender, k, int(e - s), *golomb_encode(prints[s:e] - np.uint64(k * -(-values // owners))))
                    for k, (s, e) in enumerate(zip(at[:-1], at[1:], strict=True)) if e > s]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                ["sender", "owner", "n", "width", "unary", "rests"])

        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
        last, held = None, []
        for batch in batches:
            senders, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero(np.diff(senders)) + 1
            for own, part in zip(np.split(senders, cuts), np.split(marks, cuts), strict=True):
                if len(own) and own[0] != last and held:
                    yield coded(last, held)
                    held = []
                if len(own):
                    last = int(own[0])
                    held.append(part)
        if held:
            yield coded(last, held)

    def answer(codes: pd.DataFrame) -> pd.DataFrame:
        lists = [golomb_decode(*code) for code in codes[["n", "width", "unary", "rests"]].itertuples(index=False)]
        prints, place, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        shared = np.split(times[place] > 1, np.cumsum([len(x) for x in lists])[:-1])
        return pd.DataFrame({"sender": codes["sender"], "owner": codes["owner"],
                             "bits": [np.packbits(x).tobytes() for x in shared]})

    def receive(rows: pa.Table, answers: pa.Table) -> pa.Table:
        marks = rows["mark"].to_numpy()
        prints, times, at = _by_owner(marks, values, owners)
        suspect = times > 1
        for owner, bits in zip(answers["owner"].to_pylist(), answers["bits"].to_pylist(), strict=True):
            start, end = at[owner], at[owner + 1]
            suspect[start:end] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=end - start).astype(bool)
        found = suspect[np.searchsorted(prints, marks.view(np.uint64) % np.uint64(values))]
        return rows.drop_columns(["sender"]).append_column("suspect", pa.array(found))

    answers = (sent.select("sender", "mark")
               .mapInArrow(send, "sender long, owner long, n long, width int, unary binary, rests binary")
               .groupBy("owner").applyInPandas(answer, "sender long, owner long, bits binary"))
    return (sent.groupBy("sender").cogroup(answers.groupBy("sender"))
            .applyInArrow(receive, f"{DIGESTS}, suspect boolean"))


def _texts_of(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    """Rows of ``docs`` that may be suspects, found by a bit filter of bounded size over the texts' hashes."""
    bits = min(FILTER_BITS, max(12, (64 * suspects.count()).bit_length()))
    place = F.shiftrightunsigned("mark", 64 - bits)
    words = (suspects.select(F.shiftright(place, 6).alias("word"), place.bitwiseAND(63).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))
    return (docs.withColumn("word", F.shiftright(place, 6)).join(F.broadcast(words), "word")
            .where(F.getbit("bits", place.bitwiseAND(63).cast("int")) == 1).select("doc_id", "text"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """Each row's group of equal texts: of each group the row with the largest ``doc_id`` stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.
    A NULL text is an empty one. A NULL id is smaller than any other; of rows that share text and
    largest id, one stays. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       F.xxhash64(text).alias("mark"))
    digests = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "mark",
                                 F.unhex(F.sha2("text", 256)).alias("sha")))
    total = digests.count()
    marked = stored(suspects_marked(digests, total))
    suspects = marked.where("suspect")
    # Copies are counted where they lie before their texts are shuffled.
    equal = (_texts_of(docs, suspects).groupBy("text").agg(F.count("*").alias("group_size"),
                                                          F.max("doc_id").alias("keep_id"))
             .select(F.unhex(F.sha2("text", 256)).alias("sha"), "group_size", "keep_id"))
    stays = suspects.groupBy("sha").agg(F.max(F.struct("doc_id", "row"))["row"].alias("stays"))
    groups = stored(equal.join(stays, "sha"))
    grouped = with_group_values(suspects, groups, "sha", "group_size", total)
    alone = marked.where("not suspect").select(
        "*", F.lit(1).cast("long").alias("group_size"), F.col("doc_id").alias("keep_id"), F.col("row").alias("stays"))
    return grouped.unionByName(alone).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("stays")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
