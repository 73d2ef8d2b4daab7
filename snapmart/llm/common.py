"""Helpers that the text operators share: table reading, stored steps and word hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.session import ensure_checkpoint_dir

# A word is a longest run of bytes other than these: space and tab to carriage return.
GAP_BYTES = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_GAP = np.zeros(256, bool)
_IS_GAP[list(GAP_BYTES)] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# One fixed random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def with_group_values(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Rows with the columns of their group; ``key`` is never NULL and unique in ``groups``.

    Groups with at least a thousandth of all ``total`` rows, a thousand at most, are
    broadcast, so no key of the shuffled join has more rows than that.
    """
    large = F.broadcast(groups.where(F.col(size) * 1000 >= total))
    small = groups.where(F.col(size) * 1000 < total)
    return rows.join(large, key).unionByName(rows.join(large.select(key), key, "left_anti").join(small, key))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n + 1, 1 << 16), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_blocks(column: pa.Array, most: int = 1 << 17) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The rows of a string column in runs of about ``most`` bytes, NULL read as empty.

    Yields the first row's number, the bytes, and the offsets of the rows in them. A
    longer text makes a run of its own, so memory follows the longest text. Short runs stay
    in the processor's cache.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray,
               is_gap: np.ndarray = _IS_GAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each word in a block of texts; ``is_gap`` tells for each byte if it parts words."""
    word = ~is_gap[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1] | edge[1:-1]
    ends[:-1] &= ~word[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    rows = np.searchsorted(offsets, starts, "right") - 1
    return starts, np.flatnonzero(ends) + 1, rows


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values`` (64-bit numbers), equal for equal spans."""
    up, down = powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the row of each word; ``lower`` maps A-Z to a-z first."""
    starts, ends, rows = word_spans(data, offsets)
    return span_hashes(BYTE_VALUES[LOWER_ASCII[data] if lower else data], starts, ends), rows
