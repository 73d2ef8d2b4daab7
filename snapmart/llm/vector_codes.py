"""Vectors compressed to one code byte a part, with codebooks from ball k-means.

A vector is cut into equal parts, and each part is replaced by the index of the nearest entry of
its position's codebook. An entry and the parts assigned to it form a ball. When entries move, an
entry further from a ball's centre than twice its radius can't be nearest to any of its parts;
the others are the ball's neighbours. By the same rule a part in the stable core keeps its entry,
and a part in a ring further out is compared with just the neighbours that reach its ring.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.common import read_table, stored, with_group_values

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
# Scaled components are held within this, so that squared distances fit in 64 bits.
LARGEST = 1 << 24
# Vectors handled at a time.
STEP_ROWS = 8192


def whole_vectors(table: DataFrame, parts: int = PARTS, scale: int = SCALE) -> tuple[DataFrame, int]:
    """``vec_id``, ``label`` and ``vector`` (whole numbers), and the vectors' length.

    Components are multiplied by ``scale`` and rounded down; those beyond ``LARGEST`` count as it.
    Rows whose vector is NULL or empty, or has a NULL, NaN or infinite component, are dropped.
    Zeros fill vectors up to the length of the longest and to a multiple of ``parts``.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = table.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & sound)
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-longest // parts) * parts
    within = F.transform(vector, lambda x: F.floor(F.greatest(F.least(
        x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return kept.select("vec_id", "label", F.concat(
        within, F.array_repeat(F.lit(0), F.lit(width) - F.size("embedding"))).alias("vector")), width


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return ((x - y) ** 2).sum(-1)


def nearest_entries(x: np.ndarray, book: np.ndarray, old: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each row's nearest entry of ``book`` and its squared distance; ties go to the lower index.

    ``old`` are the rows' entries so far, which form the balls: any are right, near ones save work.
    The last value counts the distances computed between rows and entries.
    """
    between = _squares(book[:, None], book[None])
    np.fill_diagonal(between, -1)
    near = np.argsort(between, axis=1, kind="stable")
    between = np.take_along_axis(between, near, 1)
    own = _squares(x, book[old])
    radius = np.full(len(book), -1, np.int64)
    np.maximum.at(radius, old, own)
    neighbours = np.where(radius < 0, 0, (between <= 4 * radius[:, None]).sum(1))
    best, least, compared = old.copy(), own.copy(), len(x)
    inside = np.arange(len(x))
    for k in range(1, int(neighbours.max(initial=0))):
        # Rows in the rings that the k-th neighbour of their ball reaches.
        inside = inside[between[old[inside], k] <= 4 * own[inside]]
        entry = near[old[inside], k]
        far = _squares(x[inside], book[entry])
        nearer = (far < least[inside]) | ((far == least[inside]) & (entry < best[inside]))
        best[inside[nearer]], least[inside[nearer]] = entry[nearer], far[nearer]
        compared += len(inside)
    return best, least, compared


def _coded(batches: Iterator[pa.RecordBatch], rounds: list[np.ndarray]):
    """Steps of the batches with the vectors' parts, their entries and squared distances after all ``rounds``."""
    for batch in (b.slice(at, STEP_ROWS) for b in batches for at in range(0, len(b), STEP_ROWS)):
        x = batch.column("vector").flatten().to_numpy().astype(np.int64)
        x = np.ascontiguousarray(x.reshape(len(batch), len(rounds[0]), -1).transpose(1, 0, 2))
        codes, errors = np.zeros(x.shape[:2], np.int64), np.zeros(x.shape[:2], np.int64)
        for books in rounds:
            for p, book in enumerate(books):
                codes[p], errors[p], _ = nearest_entries(x[p], book, codes[p])
        yield batch, x, codes, errors


def _refined(vectors: DataFrame, rounds: list[np.ndarray]) -> np.ndarray:
    """The last codebooks with each entry replaced by its parts' mean, rounded down; unused entries stay."""
    parts, entries, width = rounds[-1].shape
    shape = (parts, entries, width + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for _, x, codes, _ in _coded(batches, rounds):
            for p in range(parts):
                np.add.at(sums[p], codes[p], np.pad(x[p], ((0, 0), (0, 1)), constant_values=1))
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

    sums = np.zeros(shape, np.int64)
    for r in (vectors.select("vector").mapInArrow(add, "place long, total long")
              .groupBy("place").agg(F.sum("total").alias("total")).collect()):
        sums.flat[r["place"]] = r["total"]
    n = sums[:, :, -1:]
    return np.where(n > 0, sums[:, :, :-1] // np.maximum(n, 1), rounds[-1])


def compress_vectors(table: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Codes of the vectors in ``table`` (``vec_id, embedding, label``), see ``whole_vectors``.

    Codebooks start as the parts of the vectors with the smallest ids and are refined ``rounds``
    times. Returns ``vec_id``, ``code`` (two hex digits a part), ``error`` (the parts' squared
    distances added up), ``label_error`` (``error`` over all rows of the same label, missing ones
    together) and ``codebooks_sha256``. A missing id counts as the largest, repeated rows each count,
    and with fewer vectors than ``entries`` the codebooks are shorter.

    Tasks work out all assignments from the vectors and the codebooks of the rounds so far, which are
    small, so no vector is written or moved.
    """
    vectors, width = whole_vectors(table, parts)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()
    if not first:
        return table.sparkSession.createDataFrame([], f"vec_id {table.schema['vec_id'].dataType.simpleString()}, code "
                                                  "string, error long, label_error long, codebooks_sha256 string")
    books = [np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)]
    for _ in range(rounds):
        books.append(_refined(vectors, books))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, codes, errors in _coded(batches, books):
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([row.tobytes().hex() for row in np.ascontiguousarray(codes.T.astype(np.uint8))], pa.string()),
                 pa.array(errors.sum(0))], ["vec_id", "label", "code", "error"])

    coded = stored(vectors.mapInArrow(encode, vectors.select(
        "vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema)
        .withColumn("label", F.to_json(F.struct("label"))))
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("rows"))
    digest = hashlib.sha256(",".join(map(str, books[-1].ravel().tolist())).encode()).hexdigest()
    return with_group_values(coded, labels, "label", "rows", coded.count()).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compressed codes of all embeddings, with the distance that each loses."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))
