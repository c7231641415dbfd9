"""Keyed state on streams: running counts and inactivity flushes.

Spark refuses analytic windows on streams, so per-row running values and
buffer-and-flush logic keep a small state per key with
``applyInPandasWithState``.  Each key's rows of a micro-batch may arrive in
several Arrow chunks; they are gathered and sorted by the order columns before
the state is advanced, so a stream gives the batch answer whenever micro-batches
arrive in order.  State lives in the checkpoint and survives restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def running_count_stream(stream: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """One output row per input row with ``count``, the rows so far of its ``key``.

    ``columns`` are carried to the output (``key`` and the order columns among them).

    Most keys have few rows, so the work done once per key decides the cost.  Times that are
    only carried pass as text of their microseconds, as pandas converts them key by key.
    """
    kinds = {f.name: f.dataType for f in stream.select(*columns).schema.fields}
    times = {c for c, kind in kinds.items() if isinstance(kind, T.TimestampType) and c not in (key, *order)}
    carried = stream.select(*[F.unix_micros(c).cast("string").alias(c) if c in times else F.col(c) for c in columns])
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema.fields) + ", count bigint"

    def advance(key_values: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows, *more = chunks
        if more:
            rows = pd.concat([rows, *more], ignore_index=True)
        if len(rows) > 1:
            rows = rows.sort_values(order, kind="stable")
        seen = state.get[0] if state.exists else 0
        rows["count"] = range(seen + 1, seen + 1 + len(rows))
        state.update((seen + len(rows),))
        yield rows

    counted = carried.groupBy(key).applyInPandasWithState(
        advance, out_schema, "count bigint", "append", GroupStateTimeout.NoTimeout
    )
    return counted.withColumns({c: F.timestamp_micros(F.col(c).cast("bigint")) for c in times})


def inactivity_flush_stream(stream: DataFrame, key: str, time: str, tie: str, value: str,
                            gap_seconds: float) -> DataFrame:
    """Buffer values per key and flush them, tab-joined, after ``gap_seconds`` of silence.

    A row more than the gap after the key's latest time flushes the buffer first;
    otherwise the buffer is flushed when the watermark on ``time`` passes the
    latest time plus the gap, at once for rows that come after that.  Each flush
    clears the key's buffer.  The stream must carry a watermark on ``time``.
    """
    gap = pd.Timedelta(seconds=gap_seconds)
    out_schema = f"`{key}` string, flush_ts timestamp, text string"
    state_schema = "latest timestamp, buffered array<string>"

    def flush(key_value, latest, buffered):
        return {key: key_value, "flush_ts": latest + gap, "text": "\t".join(buffered)}

    def advance(key_values: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        key_value = key_values[0]
        out = []
        latest, buffered = (None, [])
        if state.exists:
            latest, stored = state.get
            latest = pd.Timestamp(latest)
            buffered = list(stored or [])
        if state.hasTimedOut:
            if latest is not None:
                out.append(flush(key_value, latest, buffered))
            state.remove()
        else:
            rows = pd.concat(list(chunks), ignore_index=True).sort_values([time, tie], kind="stable")
            for moment, text in zip(rows[time], rows[value]):
                moment = pd.Timestamp(moment)
                if latest is not None and moment > latest + gap:
                    out.append(flush(key_value, latest, buffered))
                    buffered = []
                    latest = None
                latest = moment if latest is None else max(latest, moment)
                if text is not None and not (isinstance(text, float) and pd.isna(text)):
                    buffered.append(text)
            due = int((latest + gap).timestamp() * 1000)
            if due <= state.getCurrentWatermarkMs():
                out.append(flush(key_value, latest, buffered))
                state.remove()
            else:
                state.update((latest.to_pydatetime(), buffered))
                state.setTimeoutTimestamp(due)
        yield pd.DataFrame(out, columns=[key, "flush_ts", "text"])

    return stream.groupBy(key).applyInPandasWithState(
        advance, out_schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout
    )


def count_trigger_stream(stream: DataFrame, key: str, order: list[str], value: str, time: str,
                         every: int = 5, evict_divisor: int | None = None) -> DataFrame:
    """Emit ``(key, row_count, sum_n, last_ts)`` on every ``every``-th valued row of a key.

    Nothing is purged: the sum covers all of the key's rows so far.  With
    ``evict_divisor``, rows whose value it divides are left out of the sum and of
    ``last_ts`` but still count toward the trigger; a trigger without surviving
    rows emits nothing.  State per key is (rows, sum, last surviving time).
    """
    out_schema = f"`{key}` string, row_count bigint, sum_n bigint, last_ts timestamp"
    state_schema = "rows bigint, total bigint, last timestamp"

    def advance(key_values: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows_seen, total, last = state.get if state.exists else (0, None, None)
        batch = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable")
        out = []
        for n, moment in zip(batch[value], batch[time]):
            rows_seen += 1
            if evict_divisor is None or int(n) % evict_divisor != 0:
                total = int(n) if total is None else total + int(n)
                last = moment
            if rows_seen % every == 0 and total is not None:
                out.append({key: key_values[0], "row_count": rows_seen, "sum_n": total, "last_ts": last})
        state.update((rows_seen, total, None if last is None else pd.Timestamp(last).to_pydatetime()))
        yield pd.DataFrame(out, columns=[key, "row_count", "sum_n", "last_ts"])

    return stream.where(F.col(value).isNotNull()).groupBy(key).applyInPandasWithState(
        advance, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
