"""Message topics as sources and sinks.

With a broker configured, topics are read and written through Spark's Kafka
source and sink (``value`` as text, ``topic`` and optional ``partition`` columns
routing each message).  Without one, a topic store is a folder of Parquet files
with the same columns, which Spark's file source and sink read and write with
the same checkpointed, exactly-once offsets.  Both forms read from the earliest
retained message and pick up new partitions or files while running.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "topic string, partition int, value string"


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster: bootstrap servers plus extra ``kafka.*`` client options."""

    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)

    def client_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


def read_topics_stream(spark: SparkSession, broker: Broker, topics: Sequence[str]) -> DataFrame:
    """Stream messages of ``topics`` from the earliest offset as ``topic``/``value`` text."""
    return (
        spark.readStream.format("kafka")
        .options(**broker.client_options())
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .load()
        .select("topic", F.col("value").cast("string").alias("value"))
    )


def publish(df: DataFrame, broker: Broker, retries: int = 3) -> None:
    """Write ``topic``/``value`` (and optional ``partition``) rows to Kafka, unkeyed.

    The producer retries a failed send ``retries`` times; delivery is at least once.
    """
    (
        df.write.format("kafka")
        .options(**broker.client_options())
        .option("kafka.retries", str(retries))
        .save()
    )


def publish_to_store(df: DataFrame, store: str) -> None:
    """Append ``topic``/``value`` (and optional ``partition``) rows to a folder-backed topic store."""
    columns = ["topic", "value"] + (["partition"] if "partition" in df.columns else [])
    df.select(*columns).write.mode("append").partitionBy("topic").parquet(store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """All messages of a folder-backed topic store."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(store)
