"""Reading the raw yearly rating files.

Each file is read with its own declared all-text schema, so a column missing from
one edition (``defensive_awareness`` in 2021) is never shifted by position; files are
stacked by column name and tagged with their edition year.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.config import NA_TOKENS
from snapmart.functions.text import null_if_token
from snapmart.operators.cleaning import normalize_headers
from snapmart.schemas import RAW_TEXT_COLUMNS, raw_columns, struct
from snapmart.sources.csv import read_headed_csv

# Default editions of the rating files: table name -> (edition year, has defensive_awareness).
EDITIONS = {"ratings_2021": (2021, False), "ratings_2022": (2022, True)}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_snapshot(spark: SparkSession, path: str, year: int,
                  has_defensive_awareness: bool = True, fmt: str = "parquet") -> DataFrame:
    """One raw yearly file with its declared schema, tagged with ``year``."""
    schema = struct(raw_columns(has_defensive_awareness))
    df = spark.read.schema(schema).format(fmt).load(path)
    return df.withColumn("year", F.lit(year).cast("int"))


def read_snapshot_csv(spark: SparkSession, path: str, year: int,
                      has_defensive_awareness: bool = True) -> DataFrame:
    """One raw yearly CSV file (headed, doubled quotes) read as text, tagged with ``year``.

    Columns are found by header, whatever its case and spaces; a declared column the file
    lacks (such as the scrape time) is NULL.
    """
    named = normalize_headers(read_headed_csv(spark, path))
    cols = []
    for name, type_name in raw_columns(has_defensive_awareness):
        header = name.replace("_", "")
        source = F.col(header) if header in named.columns else F.lit(None)
        cols.append(source.cast(type_name).alias(name))
    return named.select(*cols).withColumn("year", F.lit(year).cast("int"))


def stack_snapshots(snapshots: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from one snapshot is NULL there."""
    out = snapshots[0]
    for df in snapshots[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    ordered = ["year", *[c for c in RAW_TEXT_COLUMNS if c in out.columns], "scraped_at"]
    return out.select(*ordered)


def null_na_tokens(df: DataFrame, columns=None, tokens=NA_TOKENS) -> DataFrame:
    """Turn stored values that are empty or exactly a missing-value token into NULL."""
    columns = set(columns or [f.name for f in df.schema.fields
                              if f.dataType.typeName() == "string"])
    return df.select(*[null_if_token(c, tokens).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


# A scan with at most this many partitions counts as narrow and may be spread.
NARROW_SCAN_PARTITIONS = 64


def spread(df: DataFrame, min_partitions: int | None = None,
           narrow: int = NARROW_SCAN_PARTITIONS) -> DataFrame:
    """Round-robin a narrow scan over the cluster when it has fewer partitions than cores.

    A Parquet row group is the unit of a scan split, so a file written as one row
    group is read by one task. Spreading such a scan lets the per-row parsing that
    follows use every core. Only scans of at most ``narrow`` partitions are spread, so
    the extra shuffle is bounded; wide scans already use the cluster and are left alone.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    partitions = df.rdd.getNumPartitions()
    if partitions >= target or partitions > narrow:
        return df
    return df.repartition(target)


def scan_snapshots(spark: SparkSession, tables_dir: str,
                   editions: Mapping[str, tuple[int, bool]] = EDITIONS,
                   spread_rows: bool = True) -> DataFrame:
    """Both raw files stacked with their edition year; NA tokens and empty text are NULL.

    Every other value is kept exactly as stored (spaces, case, Unicode). With
    ``spread_rows`` a narrow scan is spread over all cores (see ``spread``).
    """
    parts = [read_snapshot(spark, table_path(tables_dir, name), year, has_da)
             for name, (year, has_da) in editions.items()]
    stacked = stack_snapshots(parts)
    return null_na_tokens(spread(stacked) if spread_rows else stacked, RAW_TEXT_COLUMNS)


def scan_csv_snapshots(spark: SparkSession, csv_dir: str,
                       editions: Mapping[str, tuple[int, bool]] = EDITIONS) -> DataFrame:
    """The rows of ``scan_snapshots`` from headed CSV files, one ``<table>.csv`` file or folder per edition."""
    parts = [read_snapshot_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", year, has_da)
             for name, (year, has_da) in editions.items()]
    return null_na_tokens(stack_snapshots(parts), RAW_TEXT_COLUMNS)


def read_snapshot_stream(spark: SparkSession, folder: str, file_glob: str, year: int,
                         has_defensive_awareness: bool = True,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw rows from the files of ``folder`` matching ``file_glob``, tagged with ``year``."""
    reader = (spark.readStream.schema(struct(raw_columns(has_defensive_awareness)))
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).withColumn("year", F.lit(year).cast("int"))


def snapshot_streams(spark: SparkSession, sources: Mapping[int, tuple[str, str, bool]],
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows of every edition as one stream; ``sources`` maps a year to (folder, glob, has DA)."""
    streams = [read_snapshot_stream(spark, folder, glob, year, has_da, max_files_per_trigger)
               for year, (folder, glob, has_da) in sources.items()]
    return stack_snapshots(streams)


def table_sources(tables_dir: str, editions: Mapping[str, tuple[int, bool]] = EDITIONS):
    """Stream sources reading the edition tables of a folder of tables, each one file or a folder of part files.

    A stream takes a single file only from a path with a pattern, so the last letter is one.
    """
    return {year: (table_path(tables_dir, name)[:-1] + "[t]", "*", has_da)
            for name, (year, has_da) in editions.items()}
