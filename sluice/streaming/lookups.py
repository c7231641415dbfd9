"""Probes answered from a dictionary that changes while the stream runs, in keyed state.

Dictionary writes and probes are two unbounded inputs of one stateful operator.  Per code it
keeps the writes that can still answer a probe, and the probes that no progress mark has
passed yet (``sluice.streaming.marks``): until then a write may land that comes before them.
So answers never depend on which input is read first, and are never revised.  Writes that
no later probe can need are dropped, so a code's state is one name and what waits.

A hot code is spread over ``SLOTS`` groups: probes go to one of them by their row id, writes
to all.  Memory of a task follows the rows of one group in a micro-batch, which
``max_files_per_trigger`` bounds.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluice.operators.enrich import NO_MATCH, salt_of
from sluice.sinks.files import read_parquet
from sluice.sources.dictionary import parse_entries
from sluice.sources.tables import SCHEMAS, stream_table
from sluice.streaming.dictionary_feed import emit_changes, run_resumable_feed
from sluice.streaming.marks import END, run_to_mark, with_marks

PROBE_TABLES = ("code_events", "code_probes")
SLOTS = 6
ANSWER_SCHEMA = "source string, seq bigint, code string, name string, arrival_ts timestamp"
_ANSWER = "source string, seq bigint, code string, name string, at bigint"
_WRITE, _PROBE = ["at", "version", "line_no", "name"], ["at", "source", "seq"]
_STATE = (
    "write_at array<bigint>, write_version array<bigint>, write_line_no array<bigint>, write_name array<string>, "
    "probe_at array<bigint>, probe_source array<string>, probe_seq array<bigint>"
)


def _arrays(columns: list[str], lists) -> dict[str, np.ndarray]:
    return {c: np.array(v, object if c in ("name", "source") else np.int64) for c, v in zip(columns, lists)}


def _joined(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {c: np.concatenate([p[c] for p in parts]) for c in parts[0]}


def _kept(rows: dict[str, np.ndarray], which) -> dict[str, np.ndarray]:
    return {c: v[which] for c, v in rows.items()}


def lookup_stream(writes: DataFrame, probes: DataFrame, marks: str, ttl_seconds: int | None = None, slots: int = SLOTS) -> DataFrame:
    """Each probe with the name last written for its code at or before its arrival, else ``no match``.

    ``writes`` streams ``code``, ``name``, ``snap_ts``, ``version`` and ``line_no``; at one instant
    the larger version and line count as later.  ``probes`` streams ``source``, ``seq``, ``code``
    and ``arrival_ts``.  With ``ttl_seconds`` a name holds for that long after each write, and
    state drops it once the marks have passed its end.  Probes without a code match nothing.
    """
    ttl = None if ttl_seconds is None else ttl_seconds * 1_000_000
    zero = F.lit(0).cast("bigint")  # not null, since pandas would turn the column into floats
    parts = (
        probes.select(
            "source", "seq", "code", F.unix_micros("arrival_ts").alias("at"), salt_of("seq", slots).alias("slot"),
            zero.alias("version"), zero.alias("line_no"),
        ),
        writes.where(F.col("code").isNotNull()).select(
            zero.alias("seq"), "code", F.unix_micros("snap_ts").alias("at"), "version", "line_no", "name",
            F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"),
        ),
    )
    merged = with_marks(parts[0].unionByName(parts[1], allowMissingColumns=True), marks)

    def advance(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stored = list(state.get) if state.exists else [[]] * 7
        written, waiting = [_arrays(_WRITE, stored[:4])], [_arrays(_PROBE, stored[4:])]
        for chunk in chunks if not state.hasTimedOut else ():
            columns = {c: chunk[c].to_numpy() for c in {*_WRITE, *_PROBE}}
            is_probe = chunk["source"].notna().to_numpy()
            for parts, names, rows in ((written, _WRITE, ~is_probe), (waiting, _PROBE, is_probe)):
                parts.append(_arrays(names, [columns[c][rows] for c in names]))
        written, waiting = _joined(written), _joined(waiting)
        written = _kept(written, np.lexsort((written["line_no"], written["version"], written["at"])))
        passed = state.getCurrentWatermarkMs() * 1000

        ready = _kept(waiting, waiting["at"] < passed)
        if len(ready["at"]):
            last = np.searchsorted(written["at"], ready["at"], "right") - 1
            found = last >= 0
            if ttl is not None:
                found[found] = ready["at"][found] < written["at"][last[found]] + ttl
            names = np.full(len(last), NO_MATCH, object)
            names[found] = written["name"][last[found]]
            yield pd.DataFrame({"source": ready["source"], "seq": ready["seq"], "code": key[0], "name": names, "at": ready["at"]})

        waiting = _kept(waiting, waiting["at"] >= passed)
        written = _kept(written, slice(max(0, np.searchsorted(written["at"], passed, "left") - 1), None))
        if ttl is not None:
            written = _kept(written, written["at"] + ttl > passed)
        due = [*waiting["at"], *(written["at"] + ttl if ttl is not None else ())]
        if len(written["at"]) or len(waiting["at"]):
            state.update(tuple(v.tolist() for rows in (written, waiting) for v in rows.values()))
            if due:  # in milliseconds; fires once the watermark is past it
                state.setTimeoutTimestamp(int(min(due)) // 1000)
        elif state.exists:
            state.remove()

    answered = merged.groupBy("code", "slot").applyInPandasWithState(
        advance, _ANSWER, _STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return answered.select("source", "seq", "code", "name", F.timestamp_micros("at").alias("arrival_ts"))


def probe_stream(spark: SparkSession, folder: str, tables: Sequence[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """The probes of several tables as one stream, each with its table as ``source``."""
    streams = [
        stream_table(spark, folder, table, max_files_per_trigger).select(
            F.lit(table).alias("source"), "seq", F.col("record").alias("code"), "arrival_ts"
        )
        for table in tables
    ]
    return reduce(DataFrame.unionByName, streams)


def answer_probes(
    spark: SparkSession, folder: str, run: str, tables: Sequence[str] = PROBE_TABLES, ttl_seconds: int | None = None,
    complete_to: datetime.datetime = END, max_files_per_trigger: int | None = None,
) -> None:
    """Answer the probes in ``folder`` that came before ``complete_to``; rerun to continue.

    ``run`` holds the answers, the marks and the checkpoint.  Without a time to live every
    dictionary copy may write its names again, as that changes no answer.  With one, only
    copies whose content changed renew their names, so the change feed goes first.
    """
    if ttl_seconds is None:
        def copies():
            return stream_table(spark, folder, "dict_snapshots", max_files_per_trigger)
    else:
        run_resumable_feed(spark, folder, f"{run}/feed", f"{run}/digests", f"{run}/feed-checkpoint", max_files_per_trigger)
        emit_changes(spark, f"{run}/feed", f"{run}/digests", f"{run}/changes", complete_to)

        def copies():
            return spark.readStream.schema(SCHEMAS["dict_snapshots"]).parquet(f"{run}/changes")

    def answers():
        probes = probe_stream(spark, folder, tables, max_files_per_trigger)
        return lookup_stream(parse_entries(copies()), probes, f"{run}/marks", ttl_seconds)

    run_to_mark(answers, f"{run}/answers", f"{run}/marks", f"{run}/checkpoint", complete_to)


def read_answers(spark: SparkSession, run: str) -> DataFrame:
    return read_parquet(spark, f"{run}/answers", ANSWER_SCHEMA)
