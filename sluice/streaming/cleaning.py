"""The access cleaning job as one restartable stream with three outputs.

Each raw line is parsed once and becomes either a JSON message in its site's detail topic
or a row of the rejects table.  The outputs are partitions of one streaming file sink, so
every micro-batch's share of all three is committed in one entry of the sink's log: after a
stop in the middle, none of them has the batch or all have it.  Readers follow that log and
see no files of unfinished batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import map_values
from sluice.plans.access import RECORD_COLUMNS, parse_access
from sluice.plans.landing import TOPIC_OF_ROUTE, decode_access, encode_access
from sluice.session import new_run_dir
from sluice.sinks.files import read_parquet, run_parquet_stream
from sluice.sources.tables import parse_tasks, read_table, spread, stream_table

REJECTS = "rejects"
ROUTE_OF_OUTPUT = {topic: route for route, topic in TOPIC_OF_ROUTE.items()}
OUTPUT_SCHEMA = "seq bigint, value string, topic string, reason string, line string, output string"


def access_outputs(lines: DataFrame) -> DataFrame:
    """Every line with its ``output``: a detail topic and the message, or ``rejects`` and the reason.

    Messages keep the line's ``seq`` beside them; rejects keep its source topic and text.
    """
    parsed = encode_access(parse_access(lines))
    clean = F.col("reason").isNull()
    return parsed.select(
        "seq",
        F.when(clean, F.col("json")).alias("value"),
        *[F.when(~clean, F.col(c)).alias(c) for c in ("topic", "reason", "line")],
        F.when(clean, map_values(F.col("route"), TOPIC_OF_ROUTE)).otherwise(REJECTS).alias("output"),
    )


def clean_access_stream(spark: SparkSession, folder: str, outputs: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, tasks: int | None = None) -> None:
    """Send all raw lines that have landed in ``folder`` to their outputs, then stop; rerun to continue.

    With ``tasks`` the lines of each micro-batch are spread over so many tasks for parsing.
    """
    lines = spread(stream_table(spark, folder, "access_log", max_files_per_trigger), tasks)
    run_parquet_stream(access_outputs(lines), outputs, checkpoint, partition_by=["output"])


def run_cleaning(spark: SparkSession, folder: str, name: str) -> str:
    """Clean all lines in ``folder`` in a new run folder; the path of its outputs."""
    run = new_run_dir(spark, name)
    tasks = parse_tasks(read_table(spark, folder, "access_log"))
    clean_access_stream(spark, folder, f"{run}/outputs", f"{run}/checkpoint", tasks=tasks)
    return f"{run}/outputs"


def read_messages(spark: SparkSession, outputs: str) -> DataFrame:
    """The messages of both detail topics, decoded, with their ``output`` and ``seq``."""
    messages = read_parquet(spark, outputs, OUTPUT_SCHEMA).where(F.col("output") != REJECTS)
    return decode_access(messages.select("output", "seq", "value"))


def read_rejects(spark: SparkSession, outputs: str) -> DataFrame:
    rejected = read_parquet(spark, outputs, OUTPUT_SCHEMA).where(F.col("output") == REJECTS)
    return rejected.select("seq", "topic", "reason", "line")


def read_outputs(spark: SparkSession, outputs: str) -> DataFrame:
    """All three outputs in one table, with nulls in the columns that an output doesn't have."""
    messages = read_messages(spark, outputs).select("output", *RECORD_COLUMNS)
    rejects = read_rejects(spark, outputs).select(F.lit(REJECTS).alias("output"), "seq", "reason", "line")
    return messages.unionByName(rejects, allowMissingColumns=True)
