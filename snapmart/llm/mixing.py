"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but no more than a
maximum number of epochs over its own words; what a capped source cannot take goes to
the others by weight. A source is then sampled in whole repetitions, and one more
repetition of some documents in a seeded order fills up the rest of its target.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.llm.common import WORD_PATTERN, read_table, stored, with_group_values

# Documents in one sampling bucket of a source, about. Buckets are taken whole in seeded
# order; only the documents of the last one are chosen singly.
BUCKET_DOCS = 4096
WEIGHT_CYCLE = (5, 2, 1)
# Rows of a table of sources, or of singly chosen documents, that may be broadcast.
BROADCAST_ROWS = 200_000


def word_count(text: str) -> Column:
    """Words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cycled_weight(position: Column, weights: tuple[float, ...] = WEIGHT_CYCLE) -> Column:
    """The weight at ``position`` (from 0) of the endlessly repeated ``weights``."""
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (position % len(weights) + 1).cast("int"))


def source_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to one row per source, with ``weight`` and ``source_size``.

    The targets add up to ``share`` times all sizes unless every source is capped. With
    the sources in the order in which they reach their caps, each prefix taken as
    capped gives the others a level of words per weight; the highest level is the right one.
    """
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("_cap"))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    return (sources.withColumn("_cap", F.col("source_size") * float(max_epochs))
            .withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least("_cap", F.col("_level") * F.col("weight")))
            .drop("_cap", "_level"))


def _filled(rows: pd.DataFrame) -> pd.DataFrame:
    """Documents of a source's last bucket that bring the sample nearest to what is needed."""
    rows = rows.sort_values("_rank", kind="stable")
    left, taken, smallest = rows["_need"].iloc[0], [], None
    for rank, size in zip(rows["_rank"], rows["_size"], strict=True):
        if 0 < size <= left:
            taken.append(rank)
            left -= size
        elif size > 0 and (smallest is None or size < smallest[0]):
            smallest = (size, rank)
    if smallest and smallest[0] < 2 * left:
        taken.append(smallest[1])
    sources = pd.Series([rows["_source"].iloc[0]] * len(taken), dtype=object)
    return pd.DataFrame({"_source": sources, "_rank": pd.Series(taken, dtype="int64")})


def mix_sources(docs: DataFrame, size: Column, share: float = 1.5, max_epochs: float = 2.0,
                weights: tuple[float, ...] = WEIGHT_CYCLE, seed: int = 7) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``copies`` to each row of ``docs``.

    ``docs`` has ``doc_id`` and ``source``; a NULL source is a source of its own. Sources
    weigh ``weights`` in turn, by code point with NULL last. ``copies`` says how often the
    mix takes the document, at most ``max_epochs`` rounded up. The order in which documents
    are sampled follows a hash of their ids and ``seed``, so reruns agree; rows of equal id
    in a source are taken together. Columns of ``docs`` with the added names are replaced.
    """
    docs = docs.withColumns({
        "size": size, "_rank": F.xxhash64("doc_id", F.lit(seed)),
        # Never NULL, and the NULL source comes last.
        "_source": F.coalesce(F.concat(F.lit("a"), F.col("source").cast("string")), F.lit("b"))}).drop("source_size", "target", "copies")
    light = stored(docs.select("_source", "_rank", F.col("size").alias("_size")))
    totals = light.groupBy("_source").agg(F.sum("_size").alias("source_size"),
                                          F.count(F.lit(1)).alias("_docs"))
    position = F.row_number().over(Window.orderBy("_source")) - 1
    targets = source_targets(totals.withColumn("weight", cycled_weight(position, weights)), share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12))
    targets = stored(targets.withColumn("_whole", F.coalesce(epochs, F.lit(0)))
                     .withColumn("_need", F.col("target") - F.col("_whole") * F.col("source_size"))
                     .withColumn("_buckets", F.ceil(F.col("_docs") / BUCKET_DOCS)))
    few_sources, total = targets.count() <= BROADCAST_ROWS, light.count()
    bucket = F.floor((F.shiftrightunsigned("_rank", 33) / float(1 << 31)) * F.col("_buckets"))

    def with_bucket(rows: DataFrame, sources: DataFrame) -> DataFrame:
        """Rows with the values of their source; no task gathers a source."""
        joined = (rows.join(F.broadcast(sources), "_source") if few_sources
                  else with_group_values(rows, sources, "_source", "_docs", total))
        return joined.withColumn("_bucket", bucket)

    filled = (with_bucket(light, targets.select("_source", "_docs", "_buckets", "_need"))
              .groupBy("_source", "_bucket", "_need").agg(F.sum("_size").alias("_in_bucket")))
    so_far = F.sum("_in_bucket").over(Window.partitionBy("_source").orderBy("_bucket"))
    last = (filled.withColumn("_before", so_far - F.col("_in_bucket"))
            .where(F.col("_before") <= F.col("_need"))
            .groupBy("_source").agg(F.max("_bucket").alias("_last"),
                                    F.max_by(F.col("_need") - F.col("_before"), "_bucket").alias("_need")))
    plan = stored(targets.drop("_need", "weight").join(last, "_source", "left"))
    edge = (with_bucket(light, plan).where(F.col("_bucket") == F.col("_last"))
            .groupBy("_source", "_rank", "_need").agg(F.sum("_size").alias("_size")))
    picked = stored(edge.groupBy("_source").applyInPandas(_filled, "_source string, _rank long")
                    .withColumn("_picked", F.lit(True)))
    if picked.count() <= BROADCAST_ROWS:
        picked = F.broadcast(picked)
    extra = (F.col("_bucket") < F.col("_last")) | F.col("_picked").isNotNull()
    copies = F.col("_whole") + F.coalesce(extra.cast("long"), F.lit(0))
    return (with_bucket(docs, plan.drop("_need")).join(picked, ["_source", "_rank"], "left")
            .withColumn("copies", copies.cast("long"))
            .drop("_rank", "_source", "_docs", "_whole", "_buckets", "_last", "_bucket", "_picked"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, word_count("text"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")
