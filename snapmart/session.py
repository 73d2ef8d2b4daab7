"""Session-level helpers: where checkpoints and outputs go.

The library never changes a setting the session already has. A checkpoint folder is
set only when the session has none (local runs and tests); on a cluster it comes
from ``spark.checkpoint.dir``, a shared folder that survives executor loss.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "snapmart.output.dir"
METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"


def keep_methods_compiled(spark: SparkSession) -> None:
    """Has Spark split the code of wide plans into short methods, unless the session sets a limit itself.

    Java only interprets methods of more than 8,000 bytes, and the steps of a table with very many
    columns become one such method by default.
    """
    if spark.conf.get(METHOD_LIMIT_CONF, None) is None:
        spark.conf.set(METHOD_LIMIT_CONF, "8000")


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by the warehouse jobs.

    ``snapmart.output.dir`` when set, else a ``snapmart`` folder under the session's
    ``spark.sql.warehouse.dir``.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return warehouse.rstrip("/") + "/snapmart"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the output root only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def stored_columns(df: DataFrame) -> DataFrame:
    """``df`` computed once into Parquet files in the checkpoint folder; readers load only their columns."""
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
