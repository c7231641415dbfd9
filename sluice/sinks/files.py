"""File sinks: partitioned Parquet and text tables, batch or streaming.

Streaming writes go through Spark's file sink, which commits each micro-batch in
its metadata log, so a restart from the same checkpoint neither loses nor repeats
rows and readers only see committed files.  Partition values are read back as
text with an explicit schema, so ``0915`` stays ``0915``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_parquet_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a streaming Parquet sink; with ``available_now`` it stops once input is drained."""
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("compression", compression)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(path)


def run_parquet_stream(stream: DataFrame, path: str, checkpoint: str, **options) -> None:
    """Drain a stream into a Parquet sink and wait for it to finish."""
    query = start_parquet_stream(stream, path, checkpoint, available_now=True, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def by_folder(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bring the rows of one output folder together, so that each folder gets few files.

    Adaptive execution splits a folder that outgrows one task and joins small ones.
    """
    return df.hint("rebalance", *[F.col(c) for c in columns])


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
    mode: str = "append",
) -> None:
    if partition_by:
        df = by_folder(df, partition_by)
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a written table with its full schema, partition columns included."""
    return spark.read.schema(schema).parquet(path)


def write_text(df: DataFrame, path: str, partition_by: Sequence[str], max_records_per_file: int | None = None) -> None:
    """Write the single string column ``line`` as UTF-8 text, one folder per partition value."""
    writer = by_folder(df, partition_by).write.mode("append").partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.text(path)


def read_text(spark: SparkSession, path: str, partition_column: str) -> DataFrame:
    """Read text written by ``write_text``; the partition value stays text."""
    return (
        spark.read.schema(f"value string, {partition_column} string")
        .text(path)
        .withColumnRenamed("value", "line")
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's checkpoint folder and read it back.

    This cuts the lineage of an expensive input that several jobs would otherwise
    recompute; the table lives on the shared checkpoint storage, so losing an
    executor does not lose it.
    """
    from sluice.session import new_run_dir

    path = f"{new_run_dir(df.sparkSession, name)}/data"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
