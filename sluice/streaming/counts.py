"""Running counts kept current on streams.

The batch aggregates of ``sluice.plans.text.count_words`` and
``sluice.plans.status.page_sums`` run unchanged on a streaming DataFrame; Spark
keeps their state in the checkpoint.  Each micro-batch writes only the keys whose
value changed, and every ``COMPACT_EVERY`` batches all current values, so that readers
start there.  Rows are written per batch id with overwrite, so a replayed batch
rewrites the same files, and readers take each key's newest value.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.times import hour_floor_ts
from sluice.plans.dictionary import labelled
from sluice.plans.status import page_sums
from sluice.plans.text import count_words
from sluice.sources.tables import stream_table
from sluice.streaming.lookups import ANSWER_SCHEMA, answer_probes
from sluice.streaming.marks import END

COMPACT_EVERY = 50
TRAFFIC_SCHEMA = "hour_start timestamp, label string, probes bigint"


def _newest(table: DataFrame, columns: list[str]) -> DataFrame:
    """Each key's value from its newest batch; the last column is the value, the others the key."""
    return table.groupBy(*columns[:-1]).agg(F.max_by(columns[-1], "batch").alias(columns[-1]))


def _keep_current(aggregate: DataFrame, output: str, checkpoint: str) -> None:
    spark, columns = aggregate.sparkSession, aggregate.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aggregate.schema.fields)

    def write(batch: DataFrame, batch_id: int) -> None:
        whole = batch_id % COMPACT_EVERY == COMPACT_EVERY - 1
        if whole:
            earlier = _table(spark, output, schema, batch_id)
            batch = _newest(earlier.select(*columns, "batch").union(batch.select(*columns, F.lit(batch_id))), columns)
        batch.write.mode("overwrite").parquet(f"{output}/whole={int(whole)}/batch={batch_id}")

    query = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _table(spark: SparkSession, output: str, schema: str, before: int | None = None) -> DataFrame:
    """The batches from the newest one with all values on, up to ``before`` when given."""
    table = spark.read.schema(f"{schema}, whole int, batch bigint").parquet(output)
    if before is not None:
        table = table.where(F.col("batch") < before)
    start = table.where("whole = 1").agg(F.max("batch")).first()[0]
    return table if start is None else table.where(F.col("batch") >= start)


def run_word_count_stream(spark: SparkSession, source_folder: str, output: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Count words of text lines arriving in ``source_folder``; rerun to continue."""
    lines = stream_table(spark, source_folder, "word_lines", max_files_per_trigger)
    _keep_current(count_words(lines), output, checkpoint)


def run_status_sum_stream(spark: SparkSession, source_folder: str, output: str, checkpoint: str) -> None:
    """Per-status page-id sums over status messages arriving in ``source_folder``."""
    _keep_current(page_sums(stream_table(spark, source_folder, "status_events")), output, checkpoint)


def read_current(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The current value of every key; ``schema`` names the key's columns first, then the value."""
    columns = [field.split()[0] for field in schema.split(", ")]
    return _newest(_table(spark, output, schema), columns)


def run_traffic_stream(spark: SparkSession, folder: str, run: str, complete_to: datetime.datetime = END,
                       max_files_per_trigger: int | None = None) -> None:
    """Count the probes before ``complete_to`` by hour and label; rerun to continue.

    The answers of the lookup stream feed a second stream that counts them.  New dictionary
    copies are taken up with the probes and answer those from their time on.
    """
    answer_probes(spark, folder, run, ("code_events",), None, complete_to, max_files_per_trigger)
    answers = labelled(spark.readStream.schema(ANSWER_SCHEMA).parquet(f"{run}/answers"))
    hour_start = hour_floor_ts(F.col("arrival_ts")).alias("hour_start")
    _keep_current(answers.groupBy(hour_start, "label").agg(F.count("*").alias("probes")), f"{run}/counts", f"{run}/counts-checkpoint")


def read_traffic(spark: SparkSession, run: str) -> DataFrame:
    return read_current(spark, f"{run}/counts", TRAFFIC_SCHEMA)
