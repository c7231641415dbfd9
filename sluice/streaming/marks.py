"""Progress marks: how a stream job knows that nothing earlier is still to come.

Inputs of one job can be read in any order: a dictionary copy may land long after the
probes it answers.  A stream that guesses its progress from the newest row it has seen
would answer too early or drop rows as late.  Here whoever lands the inputs writes a mark
instead, which promises that everything before its time has landed.  Only marks move the
stream's watermark, so rows wait in state until a mark passes them and none is ever late.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sinks.files import run_parquet_stream

COMPLETE_TO = "complete_to"
#: A mark at this time ends the input: all that waits is given out.
END = datetime.datetime(9999, 1, 1, tzinfo=datetime.timezone.utc)


def write_mark(spark: SparkSession, folder: str, complete_to: datetime.datetime = END) -> None:
    """Promise that all rows before ``complete_to`` have landed."""
    micros = (complete_to - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)) // datetime.timedelta(microseconds=1)
    spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias(COMPLETE_TO)).write.mode("append").parquet(folder)


def with_marks(stream: DataFrame, folder: str) -> DataFrame:
    """``stream`` with a watermark that follows the marks in ``folder`` and nothing else.

    The marks pass through the watermark with the rows and are then left out.  That filter
    reads the watermark's own column, which keeps Spark from moving it before the watermark.
    """
    # As a pattern, the folder may still be missing when the stream starts.
    parent, name = folder.rstrip("/").rsplit("/", 1)
    marks = stream.sparkSession.readStream.schema(f"{COMPLETE_TO} timestamp").parquet(f"{parent}/{{{name}}}")
    rows = stream.withColumn(COMPLETE_TO, F.lit(None).cast("timestamp"))
    merged = rows.unionByName(marks, allowMissingColumns=True).withWatermark(COMPLETE_TO, "0 seconds")
    return merged.where(F.col(COMPLETE_TO).isNull())


def run_to_mark(make_stream: Callable[[], DataFrame], output: str, marks: str, checkpoint: str, complete_to: datetime.datetime = END) -> None:
    """Take up all that has landed, then promise ``complete_to`` and give out what that settles.

    ``make_stream`` makes the stream anew for each of the two steps.  The mark is written after
    the rows before it are in state, so it can't overtake them.  Rerun with the same folders to
    continue, also after a stop between the steps.
    """
    run_parquet_stream(make_stream(), output, checkpoint)
    write_mark(make_stream().sparkSession, marks, complete_to)
    run_parquet_stream(make_stream(), output, checkpoint)
