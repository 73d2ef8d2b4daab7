"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before kept and the folder with the other
tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm import mixing, ngram_join, packing, pii, quality
from snapmart.llm.common import read_table, stored
from snapmart.session import ensure_checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    weights = quality.train_from_tables(spark, docs, sf_dir)
    return docs.where(quality.quality_score("text", weights, spark) >= quality.ACCEPT_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, once.

    Rows are told apart by id and text, as ids may be missing or shared by different texts.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("text"))
    groups = ngram_join.near_duplicate_groups(docs.select(row.alias("doc_id"), "text"))
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", row).join(firsts, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by the name of its kind."""
    found = pii.personal_spans(docs, pii.train_selector(docs))
    return (found.withColumn("text", pii.redacted("text")).withColumn("n_chars", F.length("text").cast("long"))
            .select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their target weights."""
    mixed = mixing.mix_sources(docs, mixing.word_count("text")).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokenised documents in sequences of fixed length."""
    return packing.pack_pieces(stored(packing.token_pieces(docs, packing.tokenizer_file())))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again by the next."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
