"""Keyed numeric ticks: event-time windows, sessions, count triggers and lateness.

Windows are epoch-aligned ``[start, end)`` intervals from Spark's ``window`` and
aggregate with map-side combine, so a hot key only adds rows to partial sums.
Sessions, count triggers and watermarks follow an order (event time within a
key, or the global ingest order) and are built on the bucketed running
aggregates of ``sluice.operators.ordered``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.times import LOCAL_ZONE, bucket_name, hour_floor_ts, hour_partitions
from sluice.operators.ordered import running
from sluice.operators.sessions import sessionize
from sluice.session import new_run_dir
from sluice.sinks.files import read_parquet, run_parquet_stream
from sluice.sources.tables import read_table, stream_table


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_ticks")


def _seconds(value: float) -> Column:
    return F.make_dt_interval(secs=F.lit(value))


def window_sums(ticks: DataFrame, duration: str, slide: str | None = None, start: str | None = None,
                with_last: bool = False) -> DataFrame:
    """Per key and event-time window holding rows with a value: ``sum_n`` (and ``last_ts``)."""
    slide = slide or duration
    window = F.window("ts", duration, slide, start) if start else F.window("ts", duration, slide)
    aggs = [F.sum("n").alias("sum_n")]
    if with_last:
        aggs.append(F.max_by("ts", "seq").alias("last_ts"))
    grouped = ticks.where(F.col("n").isNotNull()).groupBy("key", window.alias("w")).agg(*aggs)
    return grouped.select(
        "key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        *(["sum_n"] + (["last_ts"] if with_last else [])),
    )


def tumbling_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, sums over 10-second event-time windows shifted by 9 seconds."""
    return window_sums(_ticks(spark, folder), "10 seconds", start="9 seconds")


def tumbling_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, sums over 5-second event-time windows with their bounds."""
    return window_sums(_ticks(spark, folder), "5 seconds")


def sliding_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, sum and last timestamp over 10-second windows sliding every 5 seconds."""
    return window_sums(_ticks(spark, folder), "10 seconds", "5 seconds", with_last=True)


def session_sums(ticks: DataFrame, gap: Column, with_rows: bool = False) -> DataFrame:
    """Per key, event-time sessions where each row keeps its session open ``gap`` past its ts."""
    kept = ticks.where(F.col("n").isNotNull()).withColumn("_reach", F.col("ts") + gap)
    sessions = sessionize(kept, keys=["key"], time="ts", tie="seq", reach=F.col("_reach"))
    aggs = [F.max("_reach").alias("session_end")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    aggs += [F.sum("n").alias("sum_n"), F.max_by("ts", "seq").alias("last_ts")]
    return sessions.groupBy("key", "session_start").agg(*aggs)


def session_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, event-time sessions closed by a 2-second gap."""
    return session_sums(_ticks(spark, folder), _seconds(2), with_rows=True).select(
        "key", "session_start", "session_end", "rows", "sum_n", "last_ts"
    )


def session_dynamic(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, sessions where a row's gap is 2.5 s when its value is divisible by 5, else 2 s."""
    gap = F.when(F.col("n") % 5 == 0, _seconds(2.5)).otherwise(_seconds(2))
    return session_sums(_ticks(spark, folder), gap).select("key", "session_start", "session_end", "sum_n", "last_ts")


def count_window_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every two consecutive valued rows of the whole stream, keeping the first row's key."""
    valued = _ticks(spark, folder).where(F.col("n").isNotNull()).select("seq", "key", "n")
    numbered = running(valued, order=["seq"], aggs={"row_no": ("sum", F.lit(1).cast("bigint"))})
    pairs = numbered.groupBy(((F.col("row_no") + 1) / 2).cast("bigint").alias("pair_no")).agg(
        F.min_by("key", "row_no").alias("key"), F.sum("n").alias("sum_n"), F.count(F.lit(1)).alias("_rows")
    )
    return pairs.where(F.col("_rows") == 2).select("pair_no", "key", "sum_n")


def count_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """On every fifth valued row of a key, the sum of all that key's values so far."""
    valued = _ticks(spark, folder).where(F.col("n").isNotNull()).select("seq", "key", "n")
    counted = running(valued, order=["seq"], keys=["key"],
                      aggs={"row_count": ("sum", F.lit(1).cast("bigint")), "sum_n": ("sum", F.col("n"))})
    return counted.where(F.col("row_count") % 5 == 0).select("key", "row_count", "sum_n")


def count_trigger_evict(spark: SparkSession, folder: str) -> DataFrame:
    """Count trigger every fifth row of a key; rows with values divisible by 5 are evicted first."""
    valued = _ticks(spark, folder).where(F.col("n").isNotNull()).select("seq", "key", "n", "ts")
    survives = F.col("n") % 5 != 0
    counted = running(valued, order=["seq"], keys=["key"], aggs={
        "row_count": ("sum", F.lit(1).cast("bigint")),
        "sum_n": ("sum", F.when(survives, F.col("n"))),
        "_last": ("max", F.when(survives, F.struct("seq", "ts"))),
    })
    return counted.where((F.col("row_count") % 5 == 0) & F.col("_last").isNotNull()).select(
        "key", "row_count", "sum_n", F.col("_last.ts").alias("last_ts")
    )


def with_watermark(ticks: DataFrame, mark: Column, lag: Column | None = None) -> DataFrame:
    """Add ``watermark`` (the largest ``mark`` of rows with smaller seq, minus ``lag``) and ``is_late``."""
    marked = running(ticks, order=["seq"], aggs={"_mark": ("max", mark)}, inclusive=False)
    watermark = F.col("_mark") - lag if lag is not None else F.col("_mark")
    return marked.withColumn("watermark", watermark).withColumn(
        "is_late", F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False))
    ).drop("_mark")


def _flags(spark: SparkSession, folder: str, mark: Column, lag: Column | None) -> DataFrame:
    ticks = _ticks(spark, folder).select("seq", "ts", "mark", "marker")
    return with_watermark(ticks, mark, lag).select("seq", "ts", "watermark", "is_late")


def watermark_supplied(spark: SparkSession, folder: str) -> DataFrame:
    """Late flags against the largest watermark carried by earlier ticks."""
    return _flags(spark, folder, F.col("mark"), None)


def watermark_periodic(spark: SparkSession, folder: str) -> DataFrame:
    """Late flags against the largest earlier timestamp minus one second."""
    return _flags(spark, folder, F.col("ts"), _seconds(1))


def watermark_punctuated(spark: SparkSession, folder: str) -> DataFrame:
    """Late flags against a watermark advanced only by marker rows, minus one second."""
    return _flags(spark, folder, F.when(F.col("marker"), F.col("ts")), _seconds(1))


def watermark_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks that break ascending timestamps (largest earlier ts minus one millisecond)."""
    return _flags(spark, folder, F.col("ts"), _seconds(0.001))


def watermark_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """Late flags against a watermark allowing ten seconds of disorder."""
    return _flags(spark, folder, F.col("ts"), _seconds(10))


def late_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Offset 10-second window sums without rows that arrived after their window closed."""
    ticks = _ticks(spark, folder).select("seq", "key", "n", "ts")
    seen = running(ticks, order=["seq"], aggs={"_seen": ("max", F.col("ts"))}, inclusive=False)
    window_end = F.window("ts", "10 seconds", "10 seconds", "9 seconds").end
    kept = seen.where(F.col("_seen").isNull() | (F.col("_seen") < window_end))
    return window_sums(kept.drop("_seen"), "10 seconds", start="9 seconds")


def late_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per event hour, ticks and the ticks a ten-second bounded watermark leaves behind."""
    ticks = _ticks(spark, folder).select("seq", "ts", "mark", "marker")
    flagged = with_watermark(ticks, F.col("ts"), _seconds(10))
    return flagged.groupBy(hour_floor_ts(F.col("ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("is_late"), 1)).alias("late_rows")
    )


def time_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Each tick's time formatted as slash, hour and dash bucket names in local time."""
    return _ticks(spark, folder).select(
        "seq",
        bucket_name(F.col("ts"), "yyyy/MMdd/HH").alias("bucket_slash"),
        bucket_name(F.col("ts"), "yyyyMMddHH").alias("bucket_hour"),
        bucket_name(F.col("ts"), "yyyy-MM-dd--HH").alias("bucket_dash"),
    )


TICK_FILE_SCHEMA = "seq bigint, key string, n bigint, ts timestamp, year string, mmdd string, hour string"


def land_ticks_stream(spark: SparkSession, source_folder: str, path: str, checkpoint: str,
                      compression: str = "snappy", zone: str = LOCAL_ZONE) -> None:
    """Stream ticks into Parquet partitioned by local year, month-day and hour of ``ts``.

    The file sink commits files per micro-batch at its checkpoint, so readers
    never see uncommitted files and a restart neither loses nor repeats rows.
    """
    ticks = stream_table(spark, source_folder, "metric_ticks").select(
        "seq", "key", "n", "ts", *hour_partitions(F.col("ts"), zone)
    )
    run_parquet_stream(ticks, path, checkpoint, partition_by=["year", "mmdd", "hour"], compression=compression)


def parquet_sink_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks written as Parquet by local hour of their event time; read back."""
    run = new_run_dir(spark, "parquet_sink_hourly")
    land_ticks_stream(spark, folder, f"{run}/ticks", f"{run}/checkpoint")
    return read_parquet(spark, f"{run}/ticks", TICK_FILE_SCHEMA)


def parquet_sink_compressed(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks written as hourly Parquet with Snappy compression; read back."""
    run = new_run_dir(spark, "parquet_sink_compressed")
    land_ticks_stream(spark, folder, f"{run}/ticks", f"{run}/checkpoint", compression="snappy")
    return read_parquet(spark, f"{run}/ticks", TICK_FILE_SCHEMA)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
def _window_sql(size_ms: int, offset_ms: int, extra: str = "") -> str:
    start = f"(floor((epoch_ms(ts) - {offset_ms}) / {size_ms}) * {size_ms} + {offset_ms})"
    return f"""
SELECT key, to_timestamp({start} / 1000) AS window_start, to_timestamp(({start} + {size_ms}) / 1000) AS window_end,
       sum(n) AS sum_n{extra}
FROM metric_ticks WHERE n IS NOT NULL GROUP BY key, {start}
"""


TUMBLING_OFFSET_SQL = _window_sql(10_000, 9_000)
TUMBLING_AGGREGATE_SQL = _window_sql(5_000, 0)

SLIDING_REDUCE_SQL = """
WITH copies AS (
  SELECT key, n, ts, seq, floor(epoch_ms(ts) / 5000) * 5000 - s * 5000 AS start
  FROM metric_ticks, (SELECT unnest([0, 1]) AS s) WHERE n IS NOT NULL
)
SELECT key, to_timestamp(start / 1000) AS window_start, to_timestamp((start + 10000) / 1000) AS window_end,
       sum(n) AS sum_n, arg_max(ts, seq) AS last_ts
FROM copies GROUP BY key, start
"""


def _session_sql(gap_ms: str, with_rows: bool) -> str:
    rows = "count(*) AS rows, " if with_rows else ""
    return f"""
WITH t AS (
  SELECT seq, key, n, ts, epoch_ms(ts) AS ms, epoch_ms(ts) + {gap_ms} AS reach
  FROM metric_ticks WHERE n IS NOT NULL
), p AS (
  SELECT *, max(reach) OVER (PARTITION BY key ORDER BY ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM t
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ms > prev THEN 1 ELSE 0 END)
            OVER (PARTITION BY key ORDER BY ms, seq ROWS UNBOUNDED PRECEDING) AS sid
  FROM p
)
SELECT key, min(ts) AS session_start, make_timestamp(max(reach) * 1000) AS session_end, {rows}
       sum(n) AS sum_n, arg_max(ts, seq) AS last_ts
FROM s GROUP BY key, sid
"""


SESSION_FIXED_SQL = _session_sql("2000", True)
SESSION_DYNAMIC_SQL = _session_sql("CASE WHEN n % 5 = 0 THEN 2500 ELSE 2000 END", False)

COUNT_WINDOW_ALL_SQL = """
WITH r AS (SELECT seq, key, n, row_number() OVER (ORDER BY seq) AS rn FROM metric_ticks WHERE n IS NOT NULL)
SELECT (rn + 1) // 2 AS pair_no, arg_min(key, rn) AS key, sum(n) AS sum_n
FROM r GROUP BY (rn + 1) // 2 HAVING count(*) = 2
"""

COUNT_TRIGGER_SQL = """
WITH r AS (
  SELECT key, row_number() OVER w AS row_count, sum(n) OVER w AS sum_n
  FROM metric_ticks WHERE n IS NOT NULL
  WINDOW w AS (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)
)
SELECT key, row_count, sum_n FROM r WHERE row_count % 5 = 0
"""

COUNT_TRIGGER_EVICT_SQL = """
WITH r AS (
  SELECT key, seq, row_number() OVER w AS row_count,
         sum(CASE WHEN n % 5 <> 0 THEN n END) OVER w AS sum_n,
         max(CASE WHEN n % 5 <> 0 THEN seq END) OVER w AS last_seq
  FROM metric_ticks WHERE n IS NOT NULL
  WINDOW w AS (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)
)
SELECT r.key, r.row_count, r.sum_n, t.ts AS last_ts
FROM r JOIN metric_ticks t ON t.seq = r.last_seq
WHERE r.row_count % 5 = 0
"""


def _watermark_sql(mark: str, lag: str) -> str:
    return f"""
WITH w AS (
  SELECT seq, ts, max({mark}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) {lag} AS watermark
  FROM metric_ticks
)
SELECT seq, ts, watermark, coalesce(ts < watermark, false) AS is_late FROM w
"""


WATERMARK_SUPPLIED_SQL = _watermark_sql("mark", "")
WATERMARK_PERIODIC_SQL = _watermark_sql("ts", "- INTERVAL 1 SECOND")
WATERMARK_PUNCTUATED_SQL = _watermark_sql("CASE WHEN marker THEN ts END", "- INTERVAL 1 SECOND")
WATERMARK_ASCENDING_SQL = _watermark_sql("ts", "- INTERVAL 1 MILLISECOND")
WATERMARK_BOUNDED_SQL = _watermark_sql("ts", "- INTERVAL 10 SECOND")

LATE_DROP_SQL = """
WITH w AS (
  SELECT key, n, ts, floor((epoch_ms(ts) - 9000) / 10000) * 10000 + 9000 AS start,
         max(epoch_ms(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM metric_ticks
)
SELECT key, to_timestamp(start / 1000) AS window_start, to_timestamp((start + 10000) / 1000) AS window_end,
       sum(n) AS sum_n
FROM w WHERE n IS NOT NULL AND (seen IS NULL OR seen < start + 10000)
GROUP BY key, start
"""

LATE_DATA_REPORT_SQL = """
WITH w AS (
  SELECT ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS wm
  FROM metric_ticks
)
SELECT to_timestamp(floor(epoch_ms(ts) / 3600000) * 3600) AS hour_start, count(*) AS rows,
       count(*) FILTER (WHERE ts < wm) AS late_rows
FROM w GROUP BY 1
"""

TIME_BUCKET_SQL = """
SELECT seq,
  strftime(ts AT TIME ZONE 'Asia/Shanghai', '%Y/%m%d/%H') AS bucket_slash,
  strftime(ts AT TIME ZONE 'Asia/Shanghai', '%Y%m%d%H') AS bucket_hour,
  strftime(ts AT TIME ZONE 'Asia/Shanghai', '%Y-%m-%d--%H') AS bucket_dash
FROM metric_ticks
"""

PARQUET_SINK_HOURLY_SQL = """
SELECT seq, key, n, ts,
  strftime(ts AT TIME ZONE 'Asia/Shanghai', '%Y') AS year,
  strftime(ts AT TIME ZONE 'Asia/Shanghai', '%m%d') AS mmdd,
  strftime(ts AT TIME ZONE 'Asia/Shanghai', '%H') AS hour
FROM metric_ticks
"""


def window_sums_stream(ticks: DataFrame, duration: str, delay: str = "0 seconds", slide: str | None = None,
                       start: str | None = None) -> DataFrame:
    """Windowed sums on a stream with a watermark on ``ts`` trailing by ``delay``.

    In append mode a window is emitted once, when the watermark passes its end;
    rows that arrive after that are dropped.  The watermark moves per
    micro-batch (from the largest ``ts`` seen), not per row.
    """
    return window_sums(ticks.withWatermark("ts", delay), duration, slide, start)
