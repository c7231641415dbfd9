"""Readers for the raw input tables, as batch DataFrames or as file streams.

Each raw table is a folder of Parquet files named after the table.  Batch reads
go through ``spark.read.parquet`` so that filters and column pruning reach the scan.
Stream reads need a fixed schema, which is declared here once per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schemas of the raw tables, as they arrive from topics and files.
SCHEMAS: dict[str, str] = {
    "access_log": "seq bigint, topic string, arrival_ts timestamp, line string",
    "service_log": "seq bigint, arrival_ts timestamp, line string",
    "dwd_json": "seq bigint, topic string, arrival_ts timestamp, value string",
    "dict_snapshots": "version bigint, snap_ts timestamp, line_no bigint, line string",
    "code_events": "seq bigint, arrival_ts timestamp, record string",
    "code_probes": "seq bigint, arrival_ts timestamp, record string",
    "metric_ticks": (
        "seq bigint, key string, n bigint, ts timestamp, arrival_ts timestamp, "
        "marker boolean, mark timestamp"
    ),
    "word_lines": "seq bigint, arrival_ts timestamp, value string",
    "status_events": "topic_ts timestamp, value string",
    "pair_streams": (
        "seq bigint, side string, key string, value string, ts timestamp, arrival_ts timestamp"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one raw table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one raw table: ``<folder>/<name>.parquet``, a folder to which files are added, or one file.

    The path is given as a pattern, which Spark lists anew for each batch whichever of
    the two it matches.  Tables with longer names beside it are not read.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}}}.parquet")


def parse_tasks(df: DataFrame) -> int | None:
    """Tasks that a small table should be spread over; None for one that arrives in enough splits."""
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return parallelism if df.rdd.getNumPartitions() < parallelism else None
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input as it is.
        return None


def spread(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Round-robin a narrow input over the cluster before CPU-heavy per-row work.

    A large table already arrives in many splits and is left alone; a small one
    (fewer splits than the default parallelism, e.g. one Parquet row group) is
    spread so that parsing does not run on a single task.  A stream can't tell its
    splits beforehand, so it is spread over ``tasks`` when given.
    """
    if not df.isStreaming:
        tasks = tasks or parse_tasks(df)
    return df.repartition(tasks) if tasks else df
