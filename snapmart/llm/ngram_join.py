"""Exact n-gram Jaccard join of documents by a size-aware, heavy-light method.

Light sets, of few n-grams, are joined by listing their subsets of the size that a link
needs in common: two sets with such a subset in common are linked, and need no further
check. Heavy sets are joined over inverted lists of their rarest n-grams, and candidates
are verified. What both ways would cost decides how large a light set may be.

The result is the components of the link graph. So a list needs no pairs within what is
known to hang together: every set is first compared with the most typical one of its
lists, and then only with sets of other components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.llm.common import mixed, read_table, stored, text_blocks, word_hashes
from snapmart.llm.components import connected_components
from snapmart.session import stored_columns

WORDS = 5
# Links need this many hundredths of the union in common.
PERCENT = 75
# Sets above this size are always heavy; the subsets of larger ones are too many.
MOST_LIGHT = 14
_STEP = np.uint64(0x9E3779B97F4A7C15)


def common_needed(a, b, percent: int = PERCENT):
    """N-grams that sets of ``a`` and ``b`` n-grams must share to be linked."""
    return -(-percent * (a + b) // (100 + percent))


def block_ngrams(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different n-grams of each text in a block and their rows, by row.

    A text of fewer words than ``words`` has its whole sequence as its one n-gram.
    """
    hashes, rows = word_hashes(data, offsets)
    n = np.bincount(rows, minlength=len(offsets) - 1)
    ends = np.repeat(np.cumsum(n), n)
    at = np.arange(len(hashes))
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(min(words, len(hashes))):
        inside = at + k < ends
        grams[inside] = (grams[inside] + hashes[at[inside] + k]) * _STEP + np.uint64(k)
    whole = (at + words <= ends) | ((n[rows] < words) & (at == ends - n[rows]))
    grams, rows = mixed(grams[whole]), rows[whole]
    order = np.lexsort((grams, rows))
    grams, rows = grams[order], rows[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    return grams[new], rows[new]


def _set_ids(grams: np.ndarray, rows: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit identity of each text's set."""
    sizes = np.bincount(rows, minlength=texts)
    sums = np.append(np.uint64(0), np.cumsum(mixed(grams + _STEP)))
    ends = np.cumsum(sizes)
    return sizes, mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def set_keys(text: str | Column, words: int = WORDS) -> Column:
    """Each text's number of different n-grams and an id that equal sets share, NULL for the empty set."""

    @F.arrow_udf("n long, set_id long")
    def keys(texts: pa.Array) -> pa.Array:
        out = [_set_ids(*block_ngrams(data, offsets, words), len(offsets) - 1) for _, data, offsets in text_blocks(texts)]
        n, ids = (np.concatenate([b[k] for b in out] or [np.zeros(0, np.int64)]) for k in (0, 1))
        return pa.StructArray.from_arrays([pa.array(n), pa.array(ids, mask=n == 0)], ["n", "set_id"])

    return keys(text)


def set_members(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``gram`` and ``set_id`` for every n-gram of every different set; a task lists equal sets once."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                grams, rows = block_ngrams(data, offsets, words)
                sizes, ids = _set_ids(grams, rows, len(offsets) - 1)
                new = np.zeros(len(ids), bool)
                for k, own in enumerate(ids.tolist()):
                    if own not in seen:
                        seen.add(own)
                        new[k] = True
                kept = new[rows]
                yield pa.RecordBatch.from_arrays([pa.array(grams[kept].view(np.int64)), pa.array(ids[rows[kept]])],
                                                 ["gram", "set_id"])

    return docs.select("text").mapInArrow(members, "gram long, set_id long")


def shared_grams(docs: DataFrame, sizes: DataFrame, words: int, percent: int) -> DataFrame:
    """For the sets that may have a link: ``n``, and the n-grams that other sets have too, rarest first.

    A set with fewer such n-grams than a link needs has none. ``own`` counts the others.
    """
    # A window sends the n-grams over the network once; its groups spill to disk if they are large.
    others = Window.partitionBy("gram")
    shared = (set_members(docs, words)
              .withColumns({"df": F.count(F.lit(1)).over(others), "low": F.min("set_id").over(others),
                            "high": F.max("set_id").over(others)}).where("low != high"))
    by_set = shared.groupBy("set_id").agg(F.array_sort(F.collect_set(F.struct("df", "gram"))).alias("ranked"))
    return (by_set.join(sizes, "set_id").where(F.size("ranked") * 100 >= F.col("n") * percent)
            .select("set_id", "n", (F.col("n") - F.size("ranked")).alias("own"), "ranked.gram",
                    F.aggregate("ranked", F.lit(0).cast("long"), lambda total, r: total + r["df"]).alias("reach")))


def _subset_counts(n: int, shared: int, percent: int) -> int:
    return sum(comb(shared, common_needed(n, m, percent)) for m in range(-(-n * percent // 100), n * 100 // percent + 1))


def light_boundary(sets: DataFrame, percent: int) -> int:
    """The largest size for which listing subsets costs no more than scanning lists, up to ``MOST_LIGHT``."""
    small = (sets.where(F.col("n") <= MOST_LIGHT).groupBy("n", F.size("gram").alias("shared"))
             .agg(F.count(F.lit(1)).alias("sets"), F.sum("reach").alias("reach")).collect())
    best = subsets = lists = 0
    for n in range(1, MOST_LIGHT + 1):
        subsets += sum(r["sets"] * _subset_counts(n, r["shared"], percent) for r in small if r["n"] == n)
        lists += sum(r["reach"] for r in small if r["n"] == n)
        best = n if subsets <= lists else best
    return best


def light_links(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Links that connect all light sets which are linked: subsets in common prove them."""

    def subsets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for own, n, grams in zip(frame["set_id"], frame["n"], frame["gram"], strict=True):
                for m in range(-(-n * percent // 100), min(boundary, n * 100 // percent) + 1):
                    for subset in combinations(sorted(int(g) for g in grams), common_needed(n, m, percent)):
                        out.append((own, n > m, n == m, f"{min(n, m)}.{max(n, m)}:" + ",".join(map(str, subset))))
            yield pd.DataFrame(out, columns=["id", "larger", "equal", "subset"])

    keys = (sets.where(F.col("n") <= boundary).select("set_id", "n", "gram")
            .mapInPandas(subsets, "id long, larger boolean, equal boolean, subset string")
            .withColumn("key", F.sha2("subset", 256)))
    # Sets of two sizes are linked across the sizes; equal ones among themselves.
    firsts = keys.groupBy("key").agg(F.min(F.when(~F.col("larger"), F.col("id"))).alias("small"),
                                     F.min(F.when(F.col("larger") | F.col("equal"), F.col("id"))).alias("large"))
    other = F.when(F.col("larger"), F.col("small")).otherwise(F.col("large"))
    return keys.join(firsts, "key").select(F.col("id").alias("a"), other.alias("b")).where("a != b").distinct()


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are linked."""
    left = sets.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("gram").alias("grams_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("gram").alias("grams_b"))
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(common * 100 >= (F.col("n_a") + F.col("n_b") - common) * percent).select("a", "b"))


def heavy_links(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Links that connect all linked sets of which at least one is heavy."""
    # The rarest n-grams: linked sets have one in common among these, at places that leave enough after them.
    longest = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - F.col("own")
    rarest = F.slice("gram", F.lit(1), F.greatest(longest, F.lit(0)).cast("int"))
    lists = stored_columns(sets.where(F.col("n") * 100 > boundary * percent)
                           .select("set_id", "n", "own", F.posexplode(rarest).alias("at", "gram"))
                           .withColumn("at", F.col("at") + F.col("own")))
    typical = lists.groupBy("gram").agg(F.min(F.struct(F.col("own") / F.col("n"), "set_id", "n")).alias("t"))
    needed = F.ceil((F.col("n") + F.col("m")) * percent / (100 + percent))
    fits = (needed <= F.least("n", "m")) & (F.col("at") <= F.col("n") - needed)
    first = (lists.join(typical, "gram").select(F.col("set_id").alias("a"), F.col("t.set_id").alias("b"), "n", "at",
                                                F.col("t.n").alias("m"))
             .where((F.col("a") != F.col("b")) & fits).select("a", "b").distinct())
    links = stored(verified(first, sets, percent))
    groups = connected_components(links).withColumnRenamed("id", "set_id")
    grouped = lists.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    other = grouped.select("gram", F.col("set_id").alias("b"), F.col("n").alias("m"), F.col("at").alias("at_b"),
                           F.col("component").alias("component_b"))
    rest = (grouped.join(other, "gram")
            .where((F.col("set_id") < F.col("b")) & (F.col("component") != F.col("component_b")) & fits
                   & (F.col("at_b") <= F.col("m") - needed))
            .select(F.col("set_id").alias("a"), "b").distinct())
    return links.union(verified(rest, sets, percent))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if their sets of word n-grams share ``percent`` hundredths of
    their union. ``component_id`` is the smallest id that links lead to. NULL texts and
    texts without words have an empty set and no links. Words and n-grams are compared by
    64-bit hashes.
    """
    keyed = stored_columns(docs.select("doc_id", set_keys("text", words).alias("k")).select("doc_id", "k.n", "k.set_id"))
    sizes = keyed.where("n > 0").groupBy("set_id").agg(F.first("n").alias("n"), F.min("doc_id").alias("first_id"))
    sets = stored_columns(shared_grams(docs, sizes.select("set_id", "n"), words, percent))
    boundary = light_boundary(sets, percent)
    groups = connected_components(light_links(sets, boundary, percent).union(heavy_links(sets, boundary, percent)))
    named = sizes.join(groups, sizes["set_id"] == groups["id"], "left").select(
        "set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("set_id", "component_id")
    return (keyed.join(named, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
