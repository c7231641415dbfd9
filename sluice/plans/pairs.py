"""Two keyed streams: session joins, session co-groups and inactivity flushes.

Sessions and bursts are per key and formed from both sides together: a row
starts a new one when its time is more than the gap after every earlier row of
its key.  They are computed with ``sluice.operators.sessions.sessionize``, so a
hot key is cut into time ranges instead of landing on one task.  The join is an
equi-join on (key, session), which emits each left-right pair of a session once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.sessions import sessionize
from sluice.session import new_run_dir
from sluice.sources.tables import read_table


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pair_streams")


def _gap(seconds: float) -> Column:
    return F.make_dt_interval(secs=F.lit(seconds))


def with_sessions(rows: DataFrame, time: str, gap_seconds: float) -> DataFrame:
    """Rows with ``session_start``: sessions per key on ``time`` with a fixed gap."""
    return sessionize(rows, keys=["key"], time=time, tie="seq", reach=F.col(time) + _gap(gap_seconds))


def session_pairs(rows: DataFrame, gap_seconds: float = 10) -> DataFrame:
    """Each left-right pair sharing a key and a processing-time session."""
    sessions = with_sessions(rows, "arrival_ts", gap_seconds)
    left = sessions.where(F.col("side") == "left").select(
        "key", "session_start", F.col("seq").alias("left_seq"), F.col("value").alias("left_value")
    )
    right = sessions.where(F.col("side") == "right").select(
        "key", "session_start", F.col("seq").alias("right_seq"), F.col("value").alias("right_value")
    )
    return left.join(right, ["key", "session_start"]).select(
        "key", "left_seq", "right_seq", "left_value", "right_value"
    )


def session_join(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join of the two streams within 10-second processing-time sessions."""
    return session_pairs(_pairs(spark, folder))


def session_match_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of the two streams within 10-second sessions as a stream, rows without a partner included."""
    from sluice.streaming.sessions import match_sessions, read_matches

    run = new_run_dir(spark, "session_match_stream")
    match_sessions(spark, folder, run)
    return read_matches(spark, run)


def _ordered_values(side: str | None, time: str) -> Column:
    entry = F.struct(F.col(time).alias("t"), F.col("seq").alias("s"), F.col("value").alias("v"))
    keep = entry if side is None else F.when(F.col("side") == side, entry)
    return F.transform(F.array_sort(F.collect_list(keep)), lambda e: e["v"])


def session_groups(rows: DataFrame, gap_seconds: float = 10) -> DataFrame:
    """Per key and session, both sides' values in arrival order; one-sided sessions kept."""
    sessions = with_sessions(rows, "arrival_ts", gap_seconds)
    return sessions.groupBy("key", "session_start").agg(
        (F.max("arrival_ts") + _gap(gap_seconds)).alias("session_end"),
        _ordered_values("left", "arrival_ts").alias("left_values"),
        _ordered_values("right", "arrival_ts").alias("right_values"),
    )


def session_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Both sides of every 10-second processing-time session per key."""
    return session_groups(_pairs(spark, folder))


def flush_bursts(rows: DataFrame, time: str, gap_seconds: float = 3) -> DataFrame:
    """Per key and burst: ``flush_ts`` (last time plus gap) and the values joined by tabs."""
    sessions = with_sessions(rows, time, gap_seconds)
    entry = F.struct(F.col(time).alias("t"), F.col("seq").alias("s"), F.col("value").alias("v"))
    grouped = sessions.groupBy("key", "session_start").agg(
        (F.max(time) + _gap(gap_seconds)).alias("flush_ts"),
        F.array_sort(F.collect_list(F.when(F.col("value").isNotNull(), entry))).alias("_values"),
    )
    return grouped.select(
        "key", "flush_ts", F.array_join(F.transform("_values", lambda e: e["v"]), "\t").alias("text")
    )


def inactivity_flush(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, buffered values of both streams flushed after 3 s of processing-time silence."""
    return flush_bursts(_pairs(spark, folder), "arrival_ts")


def inactivity_flush_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, buffered values flushed 3 s of event time after the latest row."""
    return flush_bursts(_pairs(spark, folder), "ts")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
def _sessions_sql(time: str, gap_ms: int) -> str:
    return f"""
WITH p AS (
  SELECT *, max(epoch_us({time})) OVER (PARTITION BY key ORDER BY {time}, seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM pair_streams
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us({time}) > prev + {gap_ms} * 1000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY key ORDER BY {time}, seq ROWS UNBOUNDED PRECEDING) AS sid
  FROM p
)
"""


SESSION_JOIN_SQL = _sessions_sql("arrival_ts", 10_000) + """
SELECT l.key, l.seq AS left_seq, r.seq AS right_seq, l.value AS left_value, r.value AS right_value
FROM s l JOIN s r ON l.key = r.key AND l.sid = r.sid AND l.side = 'left' AND r.side = 'right'
"""


def _flush_sql(time: str) -> str:
    return _sessions_sql(time, 3_000) + f"""
SELECT key, max({time}) + INTERVAL 3 SECOND AS flush_ts,
       coalesce(string_agg(value, chr(9) ORDER BY {time}, seq) FILTER (WHERE value IS NOT NULL), '') AS text
FROM s GROUP BY key, sid
"""


INACTIVITY_FLUSH_SQL = _flush_sql("arrival_ts")
INACTIVITY_FLUSH_EVENT_TIME_SQL = _flush_sql("ts")

SESSION_COGROUP_SQL = _sessions_sql("arrival_ts", 10_000) + """
SELECT key, min(arrival_ts) AS session_start, max(arrival_ts) + INTERVAL 10 SECOND AS session_end,
       coalesce(list(value ORDER BY arrival_ts, seq) FILTER (WHERE side = 'left'), []) AS left_values,
       coalesce(list(value ORDER BY arrival_ts, seq) FILTER (WHERE side = 'right'), []) AS right_values
FROM s GROUP BY key, sid
"""
