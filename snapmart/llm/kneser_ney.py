"""Language-model scores by an interpolated modified Kneser-Ney model of word pairs.

Pairs are counted in Spark over the whole training corpus. The counts are written as
sorted arrays of word hashes, in shards, to the session's shared checkpoint folder, and
the workers that score texts map those files into memory. So a model may be larger than
any worker's memory, and no count passes through the driver.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.common import mixed, read_table, stored, text_blocks, word_hashes
from snapmart.llm.quality import held_out
from snapmart.session import ensure_checkpoint_dir

# Documents to one shard of the counts, about.
DOCS_PER_SHARD = 8192
START, END = np.uint64(0x51A27), np.uint64(0xE4D << 40)
HALF = np.uint64(32)
LOW = np.uint64(0xFFFFFFFF)
PARTS = "shard int, kind string, keys binary, numbers binary"
# What is kept of each word: its count; how often a word follows it; how many words follow
# it once, twice and more often; and how many different words stand before it.
WORD_NUMBERS = ("count", "followed", "once", "twice", "often", "before")


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token, token before it and row, for the words of a block of texts and one end a text."""
    words, rows = word_hashes(data, offsets)
    n = len(offsets) - 1
    tokens = np.full(len(words) + n, END, np.uint64)
    tokens[np.arange(len(words)) + rows] = words
    ends = np.cumsum(np.bincount(rows, minlength=n) + 1) - 1
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.append(0, ends[:-1] + 1)] = START
    return tokens, before, np.repeat(np.arange(n), np.diff(np.append(-1, ends)))


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Upper halves of two word hashes in one number."""
    return (before >> HALF << HALF) | (tokens >> HALF)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return (mixed(keys) % np.uint64(shards)).astype(np.int64)


def summed(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different keys and the sums of their rows of numbers."""
    if not len(keys):
        return keys, numbers
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[firsts], np.add.reduceat(numbers[order], firsts, axis=0)


def _planes(keys: np.ndarray) -> bytes:
    """Sorted numbers byte by byte, the highest first, which a shuffle compresses well."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _keys(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def _parts(kind: str, keys: np.ndarray, numbers: np.ndarray, shards: np.ndarray) -> pd.DataFrame:
    """One row for each shard with its keys, in their order, and their numbers."""
    order = np.argsort(shards, kind="stable")
    keys, numbers, shards = keys[order], numbers[order].astype("<u4"), shards[order]
    own, firsts = np.unique(shards, return_index=True)
    spans = list(zip(firsts, np.append(firsts[1:], len(keys)), strict=True))
    return pd.DataFrame({"shard": own.astype(np.int32), "kind": pd.Series([kind] * len(own), dtype=object),
                         "keys": pd.Series([_planes(keys[a:b]) for a, b in spans], dtype=object),
                         "numbers": pd.Series([numbers[a:b].tobytes() for a, b in spans], dtype=object)})


def _joined(rows: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    if not len(rows):
        return np.zeros(0, np.uint64), np.zeros((0, width), np.int64)
    return summed(np.concatenate([_keys(k) for k in rows["keys"]]),
                  np.concatenate([np.frombuffer(n, "<u4").reshape(-1, width) for n in rows["numbers"]]).astype(np.int64))


def _write(folder: str, name: str, array: np.ndarray) -> None:
    """Writes a file of the model; a task that runs again replaces it whole."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    part = f"{path}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(array))
    store.move(part, f"{path}/{name}")


def _mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """A file of the model mapped into memory, through a nameless local copy if it lies in a remote store."""
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    size = store.get_file_info(path).size
    if not size:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
        while piece := source.read(1 << 24):
            copy.write(piece)
        copy.flush()
        return np.memmap(copy, kind, "r")


def _discounts(of_counts: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and more, from how many keys have a count of 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (float(max(1, n)) for n in of_counts)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.99, 1.99, 2.99])


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, (keys[at] == wanted) if len(keys) else np.zeros(len(wanted), bool)


@dataclass
class WordPairModel:
    """Where a model's arrays lie, and its totals. Workers open the files when they first score."""

    folder: str
    shards: int
    tokens: int
    types: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_rest: float
    _files: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_files": {}}

    def _look_up(self, table: str, wanted: np.ndarray, shards: np.ndarray, width: int) -> np.ndarray:
        """Numbers of the different, sorted ``wanted`` keys; 0 for those that the table lacks."""
        out = np.zeros((len(wanted), width), np.uint32)
        order = np.argsort(shards, kind="stable")
        edges = np.searchsorted(shards[order], np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(edges)):
            name = f"{table}-{shard}"
            if name not in self._files:
                self._files[name] = (_mapped(self.folder, f"{name}.keys", "<u8"),
                                     _mapped(self.folder, f"{name}.numbers", "<u4").reshape(-1, width))
            keys, numbers = self._files[name]
            own = order[edges[shard]:edges[shard + 1]]
            at, there = _found(keys, wanted[own])
            out[own[there]] = numbers[at[there]]
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """For each text of a block: tokens, known tokens, add-one and Kneser-Ney log10 probability."""
        tokens, before, rows = tokens_of(data, offsets)
        words, at = np.unique(np.concatenate([tokens, before]), return_inverse=True)
        facts = self._look_up("words", words, shard_of(words >> HALF, self.shards), 6).astype(float)
        own, last = facts[at[:len(tokens)]], facts[at[len(tokens):]]
        keys, at = np.unique(pair_keys(before, tokens), return_inverse=True)
        together = self._look_up("pairs", keys, shard_of(keys, self.shards), 1)[at, 0].astype(float)
        cut = lambda n, by: n - by[np.minimum(n, 3).astype(int)]
        alone = cut(own[:, 5], self.word_discounts) / max(1, self.pairs) + self.word_rest / (self.types + 1)
        followed = np.maximum(1, last[:, 1])
        rest = np.where(last[:, 1] > 0, last[:, 2:5] @ self.pair_discounts[1:] / followed, 1.0)
        p = cut(together, self.pair_discounts) / followed + rest * alone
        base = np.log10((own[:, 0] + 1) / (self.tokens + self.types + 1))
        n = len(offsets) - 1
        return [np.bincount(rows, minlength=n), np.bincount(rows, own[:, 0] > 0, n).astype(np.int64),
                np.bincount(rows, base, n), np.bincount(rows, np.log10(p), n)]

    def remove(self, spark: SparkSession) -> None:
        """Deletes the files that training wrote."""
        path = spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def train_word_pairs(docs: DataFrame, text: str = "text") -> WordPairModel:
    """A model of all texts in ``docs``; NULL counts as an empty text, which is one end token.

    Words are runs without white space, with A-Z in lower case. Word counts are kept by
    64-bit hashes; pairs by 32 bits of each word, so rare words may share a pair's count.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(text).alias("text"))
    shards = 1 + docs.count() // DOCS_PER_SHARD
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/word-pairs-{uuid.uuid4().hex}"
    folder = folder if ":/" in folder else f"file://{folder}"

    def count(kind: str):
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [np.zeros(0, np.uint64)]
                for _, data, offsets in text_blocks(batch.column(0)):
                    tokens, before, _ = tokens_of(data, offsets)
                    found.append(tokens if kind == "words" else pair_keys(before, tokens))
                keys, n = np.unique(np.concatenate(found), return_counts=True)
                part = _parts(kind, keys, n, shard_of(keys >> HALF if kind == "words" else keys, shards))
                yield pa.RecordBatch.from_pandas(part, schema=_PARTS_SCHEMA, preserve_index=False)
        return docs.mapInArrow(counted, PARTS)

    def merge_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        keys, n = _joined(rows, 1)
        name = f"pairs-{rows['shard'].iloc[0]}"
        _write(folder, f"{name}.keys", keys)
        _write(folder, f"{name}.numbers", n.astype("<u4"))
        n = n[:, 0]
        followed = np.stack([n, n == 1, n == 2, n > 2], axis=1).astype(np.int64)
        first, followed = summed(keys >> HALF, followed)
        second, before = summed(keys & LOW, np.ones((len(keys), 1), np.int64))
        sizes = np.array([[np.count_nonzero(n == k) for k in (1, 2, 3, 4)]])
        return pd.concat([_parts("followed", first, followed, shard_of(first, shards)),
                          _parts("before", second, before, shard_of(second, shards)),
                          _parts("sizes", np.zeros(1, np.uint64), sizes, np.zeros(1, np.int64))])

    def merge_words(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        words, counts = _joined(rows[rows["kind"] == "words"], 1)
        if shard == shard_of(np.array([START >> HALF]), shards)[0]:
            words, counts = summed(np.append(words, START), np.append(counts, [[0]], axis=0))
        numbers = np.zeros((len(words), 6), np.int64)
        numbers[:, :1] = counts
        for kind, columns in (("followed", slice(1, 5)), ("before", slice(5, 6))):
            keys, n = _joined(rows[rows["kind"] == kind], columns.stop - columns.start)
            at, there = _found(keys, words >> HALF)
            numbers[there, columns] = n[at[there]]
        _write(folder, f"words-{shard}.keys", words)
        _write(folder, f"words-{shard}.numbers", numbers.astype("<u4"))
        before = numbers[:, 5]
        sizes = _joined(rows[rows["kind"] == "sizes"], 4)[1].sum(0)
        totals = [counts.sum(), np.count_nonzero(counts), before.sum(), *sizes,
                  *(np.count_nonzero(before == k) for k in (1, 2, 3, 4)), np.count_nonzero(before > 2)]
        return pd.DataFrame({"totals": pd.Series([[int(x) for x in totals]], dtype=object)})

    pairs = count("pairs").groupBy("shard").applyInPandas(merge_pairs, PARTS)
    found = (pairs.unionByName(count("words")).groupBy("shard")
             .applyInPandas(merge_words, "totals array<long>").collect())
    totals = np.sum([r["totals"] for r in found], axis=0) if found else np.zeros(12, np.int64)
    cuts = _discounts(totals[7:11])
    rest = (cuts[1:] @ [totals[7], totals[8], totals[11]]) / max(1, totals[2]) if found else 1.0
    return WordPairModel(folder, shards, int(totals[0]), int(totals[1]), int(totals[2]),
                         _discounts(totals[3:7]), cuts, float(rest))


_PARTS_SCHEMA = pa.schema([("shard", pa.int32()), ("kind", pa.string()), ("keys", pa.binary()),
                           ("numbers", pa.binary())])
SCORES = "n_tokens long, n_known long, base_score double, score double"


def text_scores(text: str | Column, model: WordPairModel) -> Column:
    """A struct for each text: its tokens, those known to the model, and its two log10 probabilities."""

    @F.arrow_udf(SCORES)
    def score(texts: pa.Array) -> pa.Array:
        blocks = [model.score(data, offsets) for _, data, offsets in text_blocks(texts)]
        kinds = (np.int64, np.int64, float, float)
        columns = [np.concatenate([b[k] for b in blocks] or [[]]).astype(kind) for k, kind in enumerate(kinds)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns],
                                          ["n_tokens", "n_known", "base_score", "score"])

    return score(text)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document by a model of six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out(7, 2).alias("held_out"))
    model = train_word_pairs(docs.where(~F.col("held_out")))
    scored = stored(docs.select("doc_id", "held_out", text_scores("text", model).alias("s")))
    model.remove(spark)
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")
