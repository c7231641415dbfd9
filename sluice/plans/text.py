"""Text lines: tokens, word counts, running counts, token totals and text sinks.

Tokens are the pieces between single spaces, with trailing empty pieces dropped
and no case folding or Unicode normalisation.  Running counts follow the ingest
order (``seq``) and use ``sluice.operators.ordered.running``, so neither a hot
word nor the global order puts all rows on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import tokens
from sluice.functions.times import LOCAL_ZONE, bucket_name, hour_partitions
from sluice.operators.ordered import running
from sluice.session import new_run_dir
from sluice.sinks.files import read_parquet, read_text, write_parquet, write_text
from sluice.sources.tables import read_table

MAX_FILE_BYTES = 100 * 1024 * 1024


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_lines")


def token_rows(lines: DataFrame) -> DataFrame:
    """One row per token: ``seq``, 0-based ``pos`` and ``word``."""
    return lines.where(F.col("value").isNotNull()).select(
        "seq", F.posexplode(tokens(F.col("value"))).alias("pos", "word")
    )


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Each text line split into its space-separated tokens with positions."""
    return token_rows(_lines(spark, folder))


def count_words(lines: DataFrame) -> DataFrame:
    """Occurrences per distinct token; on a stream, run it in update or complete mode."""
    return lines.select(F.explode(tokens(F.col("value"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count of every word, kept current by a stream over the text lines."""
    from sluice.streaming.counts import read_current, run_word_count_stream

    run = new_run_dir(spark, "word_count")
    run_word_count_stream(spark, folder, f"{run}/counts", f"{run}/checkpoint")
    return read_current(spark, f"{run}/counts", "word string, count bigint")


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """For each token in arrival order, the number of occurrences of its word so far."""
    rows = token_rows(_lines(spark, folder)).withColumn("pos", F.col("pos").cast("int"))
    counted = running(rows, order=["seq", "pos"], keys=["word"], aggs={"count": ("sum", F.lit(1))})
    return counted.select("seq", "pos", "word", F.col("count").cast("bigint").alias("count"))


def running_line_counts(lines: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per non-null line, its whole text's count so far, with local arrival hour partitions."""
    kept = lines.where(F.col("value").isNotNull()).select("seq", "arrival_ts", F.col("value").alias("word"))
    counted = running(kept, order=["seq"], keys=["word"], aggs={"count": ("sum", F.lit(1))})
    return counted.select(
        "seq", "word", F.col("count").cast("bigint").alias("count"), *hour_partitions(F.col("arrival_ts"), zone)
    )


def line_running_count_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per whole line, every count stored as hourly Snappy Parquet; read back."""
    run = new_run_dir(spark, "line_running_count_parquet")
    run_line_count_stream(spark, folder, f"{run}/counts", f"{run}/checkpoint")
    schema = "seq bigint, word string, count bigint, year string, mmdd string, hour string"
    return read_parquet(spark, f"{run}/counts", schema)


def token_total(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens are written downstream while their total is observed as a job metric."""
    observation = Observation("token_total")
    rows = token_rows(_lines(spark, folder)).observe(observation, F.count(F.lit(1)).alias("tokens"))
    run = new_run_dir(spark, "token_total")
    write_parquet(rows, f"{run}/tokens")
    total = observation.get["tokens"]
    return spark.createDataFrame([(int(total),)], "tokens bigint")


def token_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative token count after each non-null line, in ingest order."""
    lines = _lines(spark, folder).where(F.col("value").isNotNull())
    counted = running(lines, order=["seq"], aggs={"total": ("sum", F.size(tokens(F.col("value"))))})
    return counted.select("seq", F.col("total").cast("bigint").alias("total"))


def tokens_per_window(lines: DataFrame, duration: str = "5 seconds") -> DataFrame:
    """Tokens per epoch-aligned window of arrival time; windows without tokens give no row."""
    counted = lines.where(F.col("value").isNotNull()).groupBy(F.window("arrival_ts", duration)).agg(
        F.sum(F.size(tokens(F.col("value")))).alias("tokens")
    )
    return counted.where(F.col("tokens") > 0).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        F.col("tokens").cast("bigint").alias("tokens"),
    )


def tumbling_all(spark: SparkSession, folder: str) -> DataFrame:
    """Unkeyed token count per 5 seconds of arrival time."""
    return tokens_per_window(_lines(spark, folder))


def text_sink_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null lines appended as UTF-8 text, one folder per local arrival hour; read back."""
    lines = _lines(spark, folder).where(F.col("value").isNotNull())
    out = lines.select(F.col("value"), bucket_name(F.col("arrival_ts"), "yyyyMMddHH").alias("hour"))
    run = new_run_dir(spark, "text_sink_hourly")
    write_text(out, f"{run}/text", ["hour"])
    return read_text(spark, f"{run}/text", "hour").select("hour", "line")


def records_per_file(lines: DataFrame, column: str = "value", max_bytes: int = MAX_FILE_BYTES) -> int:
    """Rows per file that keep every file under ``max_bytes``, from the longest line."""
    longest = lines.agg(F.max(F.octet_length(column)).alias("m")).first()["m"] or 0
    return max(1, max_bytes // (longest + 1))


def text_sink_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null lines written to rolling text files per local ``yyyy-MM-dd-HH``; read back.

    Files roll after a row count derived from the longest line, so none exceeds 100 MiB.
    """
    lines = _lines(spark, folder).where(F.col("value").isNotNull())
    out = lines.select(F.col("value"), bucket_name(F.col("arrival_ts"), "yyyy-MM-dd-HH").alias("bucket"))
    run = new_run_dir(spark, "text_sink_rolling")
    write_text(out, f"{run}/text", ["bucket"], max_records_per_file=records_per_file(lines))
    return read_text(spark, f"{run}/text", "bucket").select("bucket", "line")


def read_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """An unbounded folder of newline-delimited text as a stream of ``value`` lines."""
    return spark.readStream.text(folder)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
TOKENS_SQL = """
WITH lines AS (
  SELECT seq, arrival_ts, value,
    CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM word_lines WHERE value IS NOT NULL
), tokens AS (
  SELECT seq, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM lines
)
"""

TOKENIZE_SQL = TOKENS_SQL + "SELECT seq, pos, word FROM tokens"

WORD_COUNT_SQL = TOKENS_SQL + "SELECT word, count(*) AS count FROM tokens GROUP BY word"

WORD_COUNT_RUNNING_SQL = TOKENS_SQL + """
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS count
FROM tokens
"""

TOKEN_TOTAL_SQL = TOKENS_SQL + "SELECT count(*) AS tokens FROM tokens"

TOKEN_RUNNING_TOTAL_SQL = TOKENS_SQL + """
SELECT seq, sum(len(toks)) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS total FROM lines
"""

TUMBLING_ALL_SQL = TOKENS_SQL + """
SELECT to_timestamp(floor(epoch_ms(arrival_ts) / 5000) * 5) AS window_start,
       to_timestamp(floor(epoch_ms(arrival_ts) / 5000) * 5 + 5) AS window_end,
       sum(len(toks)) AS tokens
FROM lines GROUP BY 1, 2 HAVING sum(len(toks)) > 0
"""

LINE_RUNNING_COUNT_PARQUET_SQL = """
SELECT seq, value AS word,
  count(*) OVER (PARTITION BY value ORDER BY seq ROWS UNBOUNDED PRECEDING) AS count,
  strftime(arrival_ts AT TIME ZONE 'Asia/Shanghai', '%Y') AS year,
  strftime(arrival_ts AT TIME ZONE 'Asia/Shanghai', '%m%d') AS mmdd,
  strftime(arrival_ts AT TIME ZONE 'Asia/Shanghai', '%H') AS hour
FROM word_lines WHERE value IS NOT NULL
"""

TEXT_SINK_HOURLY_SQL = """
SELECT strftime(arrival_ts AT TIME ZONE 'Asia/Shanghai', '%Y%m%d%H') AS hour, value AS line
FROM word_lines WHERE value IS NOT NULL
"""

TEXT_SINK_ROLLING_SQL = """
SELECT strftime(arrival_ts AT TIME ZONE 'Asia/Shanghai', '%Y-%m-%d-%H') AS bucket, value AS line
FROM word_lines WHERE value IS NOT NULL
"""

LINE_STREAM_SQL = "SELECT value FROM word_lines WHERE value IS NOT NULL"


def run_line_count_stream(spark: SparkSession, source_folder: str, path: str, checkpoint: str,
                          zone: str = LOCAL_ZONE) -> None:
    """Stream text lines into hourly Snappy Parquet with each line's running count.

    The count per whole line lives in keyed state in the checkpoint, so a restart
    continues counting without losing or repeating a row.
    """
    from sluice.sinks.files import run_parquet_stream
    from sluice.sources.tables import stream_table
    from sluice.streaming.state import running_count_stream

    lines = stream_table(spark, source_folder, "word_lines").where(F.col("value").isNotNull())
    counted = running_count_stream(
        lines.withColumnRenamed("value", "word"), key="word", order=["seq"], columns=["seq", "word", "arrival_ts"]
    )
    rows = counted.select("seq", "word", "count", *hour_partitions(F.col("arrival_ts"), zone))
    run_parquet_stream(rows, path, checkpoint, partition_by=["year", "mmdd", "hour"], compression="snappy")
