"""Page-status messages: a per-status sum of page ids and a topic-to-topic copy.

The sum keeps only messages that are one JSON object.  ``status`` must be a
JSON string; ``page_id`` counts when it is a JSON string or number whose text is
a base-10 integer in the 32-bit range.  The aggregation is a plain grouped sum,
so Spark combines partial sums before the shuffle; on a stream the same
expression runs in update mode and keeps every status's sum current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import jsontext as J
from sluice.plans.landing import parsed_objects
from sluice.session import new_run_dir
from sluice.sinks.files import run_parquet_stream
from sluice.sources.tables import stream_table
from sluice.sources.topics import read_store

_INT32 = r"^-?[0-9]+\z"


def status_pages(messages: DataFrame) -> DataFrame:
    """``status`` and integer ``page_id`` of each JSON-object message."""
    objects = parsed_objects(messages)
    doc = F.col("_json")
    kind = J.json_type(doc, "$.page_id")
    text = F.when(kind == "STRING", F.try_variant_get(doc, "$.page_id", "string")).when(
        kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(doc, "$.page_id", "string")
    )
    page = F.when(text.rlike(_INT32), text.try_cast("int"))
    return objects.select(J.string_field(doc, "$.status").alias("status"), page.alias("page_id"))


def page_sums(messages: DataFrame) -> DataFrame:
    """Per status (null is a group), the sum of counted page ids; null when none counted."""
    return status_pages(messages).groupBy("status").agg(F.sum(F.col("page_id").cast("bigint")).alias("page_id_sum"))


def status_page_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of integer page ids per status, kept current by a stream over the status topic."""
    from sluice.streaming.counts import read_current, run_status_sum_stream

    run = new_run_dir(spark, "status_page_sum")
    run_status_sum_stream(spark, folder, f"{run}/sums", f"{run}/checkpoint")
    return read_current(spark, f"{run}/sums", "status string, page_id_sum bigint")


def copy_messages(messages: DataFrame, target_topic: str) -> DataFrame:
    """Messages with a value, readdressed to ``target_topic``; values stay byte for byte."""
    return messages.where(F.col("value").isNotNull()).select(
        F.lit(target_topic).alias("topic"), "value"
    )


def status_topic_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Status messages streamed unchanged to another topic; the copies read back."""
    run = new_run_dir(spark, "status_topic_copy")
    run_copy_stream(spark, folder, "status_copy", f"{run}/topics", f"{run}/checkpoint")
    return read_store(spark, f"{run}/topics").select("value")


def run_copy_stream(spark: SparkSession, source_folder: str, target_topic: str, store: str, checkpoint: str) -> None:
    """Copy the status messages that have landed to ``target_topic`` in ``store``; rerun to resume."""
    copies = copy_messages(stream_table(spark, source_folder, "status_events"), target_topic)
    run_parquet_stream(copies, store, checkpoint, partition_by=["topic"])


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
STATUS_PAGE_SUM_SQL = r"""
WITH objects AS (
  SELECT value FROM status_events
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), fields AS (
  SELECT CASE WHEN json_type(value, '$.status') = 'VARCHAR' THEN value ->> '$.status' END AS status,
         CASE WHEN json_type(value, '$.page_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN value ->> '$.page_id' END AS page_text
  FROM objects
)
SELECT status, sum(CASE WHEN regexp_full_match(page_text, '-?[0-9]+') THEN TRY_CAST(page_text AS INTEGER) END) AS page_id_sum
FROM fields GROUP BY status
"""

STATUS_TOPIC_COPY_SQL = "SELECT value FROM status_events WHERE value IS NOT NULL"


def page_sums_sql(messages: DataFrame, view: str = "status_pages") -> DataFrame:
    """``page_sums`` written as SQL over a temporary view of the typed messages.

    The view may be over a streaming DataFrame; the same statement then runs as
    a streaming aggregation in update or complete mode.
    """
    status_pages(messages).createOrReplaceTempView(view)
    return messages.sparkSession.sql(
        f"SELECT status, sum(CAST(page_id AS BIGINT)) AS page_id_sum FROM {view} GROUP BY status"
    )
