"""Access messages landed once, however often and however far apart the topics deliver them.

Lines of one topic with the same text are deliveries of one message.  Its record time comes
from that text, so all its deliveries belong to one hour of one table.  Each micro-batch
therefore merges its messages with those that its hours hold already and replaces only these
hours (``sluice.sinks.versions``), with the micro-batch's id as version.  The warehouse and
the checkpoint belong together: a repeated run finds nothing new and changes nothing, and a
batch that was stopped in the middle is merged again with the state before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.access import RECORD_COLUMNS, RECORD_SCHEMA, parse_access, to_warehouse_rows
from sluice.sinks.files import materialize
from sluice.sinks.versions import read_current, replace_partitions
from sluice.sources.tables import spread, stream_table

PARTITIONS = ["table_name", "year", "mmdd", "hour"]
MESSAGE_SCHEMA = f"message string, seq bigint, deliveries bigint, {RECORD_SCHEMA}"


def messages(lines: DataFrame) -> DataFrame:
    """One row per message that parses: its digest, first ``seq``, ``deliveries``, record and partition.

    Deliveries are counted before parsing, so each text is parsed once and a text that
    makes up much of the input is combined before the shuffle.
    """
    distinct = lines.groupBy("topic", "line").agg(F.min("seq").alias("seq"), F.count("*").alias("deliveries"))
    parsed = parse_access(distinct, keep=["deliveries"]).where(F.col("reason").isNull())
    digest = F.sha2(F.encode("line", "UTF-8"), 256).alias("message")
    return to_warehouse_rows(parsed, keep=[digest, F.col("seq"), F.col("deliveries")])


def merged(rows: DataFrame) -> DataFrame:
    """Rows of the same message as one, with the smallest ``seq`` and all deliveries."""
    record = F.struct(*RECORD_COLUMNS)
    grouped = rows.groupBy(*PARTITIONS, "message").agg(
        F.min("seq").alias("seq"), F.sum("deliveries").alias("deliveries"), F.first(record).alias("record")
    )
    return grouped.select("message", "seq", "deliveries", "record.*", *PARTITIONS)


def land_once(spark: SparkSession, folder: str, warehouse: str, checkpoint: str,
              max_files_per_trigger: int | None = None, tasks: int | None = None) -> None:
    """Merge all access lines that have landed in ``folder`` into the warehouse; rerun to continue."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = materialize(messages(spread(batch, tasks)), "messages")
        if batch_id > 0:
            landed = read_current(new.sparkSession, warehouse, MESSAGE_SCHEMA, PARTITIONS, before=batch_id)
            landed = landed.join(new.select(*PARTITIONS).distinct(), PARTITIONS, "left_semi")
            new = materialize(merged(new.unionByName(landed)), "merged-messages")
        replace_partitions(new, warehouse, PARTITIONS, batch_id)

    query = (
        stream_table(spark, folder, "access_log", max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_landed(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_current(spark, warehouse, MESSAGE_SCHEMA, PARTITIONS).drop("message")
