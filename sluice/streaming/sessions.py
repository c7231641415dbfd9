"""Matching two keyed streams within sessions, with the open sessions in keyed state.

Per key both sides form sessions together: a row that comes more than the gap after the one
before it starts a new session.  Rows wait in state until a progress mark
(``sluice.streaming.marks``) has passed their session's end, since until then another row
could prolong it or join it to the next.  A timer then closes the session and gives out its
matches once.  State holds open sessions only.  A task's memory follows the rows of one key
in a micro-batch, which ``max_files_per_trigger`` bounds, and its open session.  Closed
sessions leave the state in pieces of bounded size, which other tasks turn into matches.
"""

from __future__ import annotations

import datetime
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluice.sinks.files import read_parquet
from sluice.sources.tables import stream_table
from sluice.streaming.marks import END, run_to_mark, with_marks

MATCH_SCHEMA = "key string, session_start timestamp, left_seq bigint, right_seq bigint, left_value string, right_value string"
_PIECE = ("key string, start bigint, part int, left_seq array<bigint>, left_value array<string>, "
          "right_seq array<bigint>, right_value array<string>")
_COLUMNS = {"at": np.int64, "seq": np.int64, "is_left": bool, "value": object}
_STATE = "at array<bigint>, seq array<bigint>, is_left array<boolean>, value array<string>"
#: Rows of one side in a piece of a session, whose matches one task gives out.
SIDE_ROWS = 500
#: Pieces that leave a key's state at once.
PIECES = 1000


def _pieces(starts: np.ndarray, middles: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, slice, slice]]:
    """Cut sessions (left rows up to the middle, then right rows) so that each left row meets each right row in one piece."""
    for start, middle, end in zip(starts.tolist(), middles.tolist(), ends.tolist()):
        part = 0
        for left in range(start, max(middle, start + 1), SIDE_ROWS):
            for right in range(middle, max(end, middle + 1), SIDE_ROWS):
                yield start, part, slice(left, min(left + SIDE_ROWS, middle)), slice(right, min(right + SIDE_ROWS, end))
                part += 1


def _closed(key: str, bounds: np.ndarray, at: np.ndarray, seq: np.ndarray, is_left: np.ndarray,
            value: np.ndarray) -> Iterator[pd.DataFrame]:
    """The pieces of the sessions between ``bounds``, whose rows are in order of time."""
    session = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    sides = np.lexsort((~is_left[:bounds[-1]], session))
    seq, value = seq[sides], value[sides]
    middles = bounds[:-1] + np.add.reduceat(is_left[:bounds[-1]], bounds[:-1], dtype=np.int64)
    pieces = _pieces(bounds[:-1], middles, bounds[1:])
    while some := list(itertools.islice(pieces, PIECES)):
        first, part, left, right = zip(*some)
        yield pd.DataFrame({
            "key": key, "start": at[list(first)], "part": part,
            "left_seq": [seq[rows] for rows in left], "left_value": [value[rows] for rows in left],
            "right_seq": [seq[rows] for rows in right], "right_value": [value[rows] for rows in right],
        })


def _matches(pieces: DataFrame) -> DataFrame:
    """Every left row with every right row of a piece, or each row alone if a side is missing.

    Pieces are dealt out first, so that the matches of a busy key are made by many tasks.
    """
    sides = [F.arrays_zip(f"{side}_seq", f"{side}_value").alias(side) for side in ("left", "right")]
    dealt = pieces.select("key", F.timestamp_micros("start").alias("session_start"), "part", *sides).repartition("key", "session_start", "part")
    matched = dealt.withColumn("left", F.explode_outer("left")).withColumn("right", F.explode_outer("right"))
    return matched.select("key", "session_start", "left.left_seq", "right.right_seq", "left.left_value", "right.right_value")


def session_match_stream(rows: DataFrame, marks: str, gap_seconds: float = 10) -> DataFrame:
    """Matches of ``left`` and ``right`` rows (``side``) that share ``key`` and session on ``arrival_ts``.

    Sessions with one side give each row once, with nulls for the other side.
    """
    gap = round(gap_seconds * 1_000_000)
    stream = rows.select("key", F.unix_micros("arrival_ts").alias("at"), "seq", (F.col("side") == "left").alias("is_left"), "value")

    def advance(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts = [state.get] if state.exists else []
        parts += [[chunk[c] for c in _COLUMNS] for chunk in chunks] if not state.hasTimedOut else []
        columns = [np.concatenate([np.asarray(c, kind) for c in same]) for same, kind in zip(zip(*parts), _COLUMNS.values())]
        order = np.lexsort((columns[1], columns[0]))
        columns = [c[order] for c in columns]
        at = columns[0]
        passed = state.getCurrentWatermarkMs() * 1000
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(at) > gap) + 1, [len(at)]])
        closed = int((at[bounds[1:] - 1] + gap < passed).sum())
        if closed:
            yield from _closed(key[0], bounds[:closed + 1], *columns)
        if closed == len(bounds) - 1:
            if state.exists:
                state.remove()
            return
        state.update(tuple(c[bounds[closed]:].tolist() for c in columns))
        state.setTimeoutTimestamp(int(at[bounds[closed + 1] - 1] + gap) // 1000)

    pieces = with_marks(stream, marks).groupBy("key").applyInPandasWithState(
        advance, _PIECE, _STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return _matches(pieces)


def match_sessions(spark: SparkSession, folder: str, run: str, complete_to: datetime.datetime = END,
                   max_files_per_trigger: int | None = None) -> None:
    """Match the rows of ``pair_streams`` in sessions that ended before ``complete_to``; rerun to continue."""

    def matches():
        return session_match_stream(stream_table(spark, folder, "pair_streams", max_files_per_trigger), f"{run}/marks")

    run_to_mark(matches, f"{run}/matches", f"{run}/marks", f"{run}/checkpoint", complete_to)


def read_matches(spark: SparkSession, run: str) -> DataFrame:
    return read_parquet(spark, f"{run}/matches", MATCH_SCHEMA)
