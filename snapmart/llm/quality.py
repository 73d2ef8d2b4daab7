"""Quality classifier: logistic regression over hashed word n-grams.

Every word gives two views: the word itself and its shape, in which a run of letters,
capitals or digits becomes one sign and a word repeated at once is marked. Single words
and pairs of both views are hashed into a fixed number of features, whose values are
their shares of the text. Training follows the regularised leader (FTRL-proximal), one
document at a time; a score is one sparse dot product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.common import BYTE_VALUES, read_table, span_hashes, text_blocks, word_spans

FEATURE_BITS = 18
# Labelled documents to learn from, on average, at most; more labels are thinned by hash.
TRAINING_ROWS = 16_000
TRAINING_SHARDS = 4
ACCEPT_FROM = 0.3
# Feature shares are multiplied by this, so that weights stay small.
SHARE_SCALE = 8.0

_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[97:123] = _CLASS[128:] = 97
_CLASS[65:91] = 65
_CLASS[48:58] = 48


def ngram_features(data: np.ndarray, offsets: np.ndarray,
                   bits: int = FEATURE_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Feature number and row of every n-gram occurrence in a block of texts."""
    starts, ends, rows = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = span_hashes(BYTE_VALUES[data], starts, ends)
    kind = _CLASS[data]
    kept = np.ones(len(data), bool)
    kept[1:] = kind[1:] != kind[:-1]
    kept[starts] = True
    place = np.cumsum(kept) - 1
    shapes = span_hashes(BYTE_VALUES[kind[kept]], place[starts], place[ends - 1] + 1)
    paired = rows[1:] == rows[:-1]
    shapes[1:][paired & (words[1:] == words[:-1])] = 1
    out, where = [], []
    for k, view in enumerate((words, shapes)):
        pairs = (view[:-1] * np.uint64(0x9FB21C651E98DF25) + view[1:])[paired]
        for j, grams in enumerate((view, pairs)):
            salted = (grams + np.uint64(2 * k + j)) * np.uint64(0xD6E8FEB86659FD93)
            out.append((salted >> np.uint64(64 - bits)).astype(np.int64))
        where += [rows, rows[1:][paired]]
    return np.concatenate(out), np.concatenate(where)


@dataclass
class FollowTheLeader:
    """FTRL-proximal state for logistic regression; the last feature is the constant."""

    size: int
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.5

    def __post_init__(self) -> None:
        self.z, self.n = np.zeros(self.size + 1), np.zeros(self.size + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        w = -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        return np.where(np.abs(z) <= self.l1, 0.0, w)

    def learn(self, at: np.ndarray, x: np.ndarray, label: float) -> None:
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        was = self.n[at]
        self.n[at] = was + g * g
        self.z[at] += g - (np.sqrt(was + g * g) - np.sqrt(was)) / self.alpha * w


def _shard_weights(rows: pd.DataFrame, bits: int, epochs: int) -> np.ndarray:
    examples = []
    rows = rows.sort_values(["_order", "_label"], kind="stable")
    labels = rows["_label"].to_numpy()
    for first, data, offsets in text_blocks(pa.array(rows["_text"], pa.string())):
        at, of = ngram_features(data, offsets, bits)
        keys, counts = np.unique(of * (1 << bits) + at, return_counts=True)
        edges = np.searchsorted(keys, np.arange(len(offsets)) << bits)
        for k in range(len(offsets) - 1):
            part, n = keys[edges[k]:edges[k + 1]], counts[edges[k]:edges[k + 1]]
            examples.append((np.append(part & ((1 << bits) - 1), 1 << bits).astype(np.int32),
                             np.append(n * (SHARE_SCALE / max(1, n.sum())), 1.0).astype(np.float32),
                             labels[first + k]))
    model = FollowTheLeader(1 << bits)
    for _ in range(epochs):
        for example in examples:
            model.learn(*example)
    return model.weights()


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                  training_rows: int = TRAINING_ROWS, bits: int = FEATURE_BITS,
                  epochs: int = 3) -> np.ndarray:
    """Weights learnt from the ``labels`` rows (``doc_id`` and ``label``, 0 or 1) found in ``docs``.

    At most about ``training_rows`` labelled documents are used, chosen by a hash of
    their ids. They are learnt in a fixed number of shards, one task each, whose weights
    are averaged. Rows without a label or an id are left out; a document with several
    labels counts once for each. Without any labelled row all weights are 0, so every
    text scores 0.5.
    """
    known = labels.select("doc_id", F.col(label).cast("double").alias("_label")).dropna()
    share = min(1.0, training_rows / max(1, known.count()))
    order = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("training")), F.lit(1_000_000_007))
    picked = known.withColumn("_order", order).where(F.col("_order") < share * 1_000_000_007)
    rows = (docs.select("doc_id", F.col("text").alias("_text")).join(F.broadcast(picked), "doc_id")
            .select("_text", "_label", "_order",
                    F.pmod("_order", F.lit(TRAINING_SHARDS)).alias("_shard")))

    def train(shard: pd.DataFrame) -> pd.DataFrame:
        w = _shard_weights(shard, bits, epochs)
        return pd.DataFrame({"rows": [len(shard)], "weights": [w.astype("<f4").tobytes()]})

    parts = rows.groupBy("_shard").applyInPandas(train, "rows long, weights binary").collect()
    total = np.zeros((1 << bits) + 1)
    for part in sorted(parts, key=lambda p: bytes(p["weights"])):
        total += np.frombuffer(part["weights"], "<f4") * (part["rows"] / sum(p["rows"] for p in parts))
    return total.astype(np.float32)


def quality_score(text: str | Column, weights: np.ndarray, spark: SparkSession) -> Column:
    """Probability, 0 to 1, that a text is good; NULL and empty texts score by the constant alone."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        w = shared.value
        bits = int(len(w) - 1).bit_length() - 1
        out = []
        for _, data, offsets in text_blocks(texts):
            at, of = ngram_features(data, offsets, bits)
            n = np.bincount(of, minlength=len(offsets) - 1)
            sums = np.bincount(of, w[at], len(offsets) - 1) * SHARE_SCALE / np.maximum(1, n)
            out.append(1 / (1 + np.exp(-np.clip(sums + w[-1], -30, 30))))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(text)


def held_out(parts: int, part: int) -> Column:
    """True for the documents whose id's CRC-32 leaves the remainder ``part``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def train_from_tables(spark: SparkSession, docs: DataFrame, tables_dir: str) -> np.ndarray:
    """Weights from the labelled four fifths of ``docs``; the last fifth stays unseen."""
    return train_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out(5, 0)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    score = quality_score("text", train_from_tables(spark, docs, tables_dir), spark)
    return (docs.select("doc_id", held_out(5, 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int")))
