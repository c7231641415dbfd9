"""Probe enrichment as a stream, with the dictionary kept beside the checkpoint.

The dictionary's interval history is written as a table next to the stream's
checkpoint (``write_history``); every micro-batch reads it and joins it as of each
probe's arrival, copied to every task while its bytes are few.  After
a restart the table is read back, so the enrichment continues with the same
dictionary.  Results are written per batch id with overwrite, so a replayed
batch rewrites its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import enrich as E
from sluice.sources import dictionary as D
from sluice.sources.tables import stream_table

OUTPUT_SCHEMA = "seq bigint, code string, name string, batch bigint"


def write_history(snapshots: DataFrame, path: str) -> None:
    """Store the interval history of the dictionary copies as a table."""
    E.history(D.snapshot_maps(D.change_feed(snapshots))).write.mode("overwrite").parquet(path)


def run_enrichment_stream(spark: SparkSession, events_folder: str, history: str, output: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Enrich every landed probe as of its arrival, then stop; rerun to resume."""
    events = stream_table(spark, events_folder, "code_events", max_files_per_trigger).select(
        "seq", "arrival_ts", F.col("record").alias("code")
    )

    def enrich(batch: DataFrame, batch_id: int) -> None:
        intervals = batch.sparkSession.read.parquet(history)
        named = E.lookup_asof(batch, intervals, "code", "arrival_ts")
        named.select("seq", "code", "name").write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    query = (
        events.writeStream.foreachBatch(enrich)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_enriched(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(OUTPUT_SCHEMA).parquet(output).drop("batch")
