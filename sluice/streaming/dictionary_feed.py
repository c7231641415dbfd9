"""A dictionary change feed that survives restarts.

Dictionary copies stream in as files, and one copy may be spread over several files
and micro-batches.  Each micro-batch stores its lines and, per version, its share of
the content digest (``sluice.sources.dictionary.content_digest``); the shares of a
version add up to the digest of its whole content.  A line that was delivered before
is left out, so it counts once.  The feed is read as the lines of
the versions whose digest differs from that of the version before, so a copy that is
only half there changes nothing for good.  Lines and digests are written per batch id
with overwrite: a batch replayed after a failure rewrites the same files.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.sources.dictionary import LINE_COLUMNS, content_digest, distinct_lines
from sluice.sources.tables import stream_table

STATE_SCHEMA = "version bigint, lines bigint, h1 string, h2 bigint, batch bigint"
OUTPUT_SCHEMA = "version bigint, snap_ts timestamp, line_no bigint, line string, batch bigint"


def store_batch(batch: DataFrame, batch_id: int, output: str, state: str) -> None:
    """Write the lines of one micro-batch and the digest of what it holds of each version."""
    stored = f"{output}/batch={batch_id}"
    lines = distinct_lines(batch)
    if batch_id > 0:
        earlier = batch.sparkSession.read.schema(OUTPUT_SCHEMA).parquet(output).where(F.col("batch") < batch_id)
        lines = lines.join(earlier, ["version", "line_no"], "left_anti").select(*LINE_COLUMNS)
    lines.write.mode("overwrite").parquet(stored)
    written = batch.sparkSession.read.schema(lines.schema).parquet(stored)
    content_digest(written).drop("snap_ts").write.mode("overwrite").parquet(f"{state}/batch={batch_id}")


def run_resumable_feed(spark: SparkSession, source_folder: str, output: str, state: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Process every dictionary copy that has landed, then stop; rerun to resume."""
    stream = stream_table(spark, source_folder, "dict_snapshots", max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: store_batch(df, batch_id, output, state))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_feed(spark: SparkSession, output: str, state: str) -> DataFrame:
    """All lines of the first version and of each later one that changed the content.

    The window runs over one small row per version.
    """
    digests = spark.read.schema(STATE_SCHEMA).parquet(state).groupBy("version").agg(
        F.struct(
            F.sum("lines"), F.sum(F.col("h1").cast("decimal(38,0)")), F.sum("h2")
        ).alias("digest")
    )
    before = F.lag("digest").over(Window.orderBy("version"))
    changed = digests.select("version", (~F.col("digest").eqNullSafe(before)).alias("changed")).where("changed")
    lines = distinct_lines(spark.read.schema(OUTPUT_SCHEMA).parquet(output))
    return lines.join(changed, "version", "left_semi").select(*LINE_COLUMNS)


def emit_changes(spark: SparkSession, output: str, state: str, changes: str, complete_to: datetime.datetime) -> None:
    """Append the feed's new lines from copies read before ``complete_to`` to the table ``changes``.

    All lines of these copies must have landed.  Lines that are there already are left out,
    so a stop while they were being written is mended by the next run.
    """
    feed = read_feed(spark, output, state).where(F.col("snap_ts") < F.lit(complete_to))
    feed.limit(0).write.mode("append").parquet(changes)
    written = spark.read.schema(feed.schema).parquet(changes)
    feed.join(written, ["version", "line_no"], "left_anti").select(*LINE_COLUMNS).write.mode("append").parquet(changes)
