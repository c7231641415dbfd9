"""Gap-based sessions per key that stay balanced when one key is hot.

A row starts a new session when its time is beyond the reach (time plus gap) of
every earlier row of its key; rows exactly one gap apart share a session.  The
reach may differ per row, which gives dynamic gaps.  Both steps are running
aggregates from ``sluice.operators.ordered``, so no task holds a whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.ordered import BUCKET, running, with_buckets
from sluice.sinks.files import materialize


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    tie: str,
    reach: Column,
    out: str = "session_start",
    buckets: int | None = None,
    checkpoint_input: bool = False,
) -> DataFrame:
    """Add ``out``, the time of the first row of each row's session.

    ``reach`` is the time up to which a row keeps its session open (time plus the
    gap); ``time`` orders rows within a key and ``tie`` breaks equal times.
    The scan reads its input several times (range bounds, per-range carries and
    the final pass); with ``checkpoint_input`` an expensive input is computed once
    and written as a table in the session's checkpoint folder first.
    """
    if checkpoint_input:
        df = materialize(df, "sessionize-input")
    data = with_buckets(df, time, buckets, BUCKET)
    data = running(
        data,
        order=[time, tie],
        keys=keys,
        aggs={"_prev_reach": ("max", reach)},
        inclusive=False,
        keep_bucket=True,
    )
    starts = F.col("_prev_reach").isNull() | (F.col(time) > F.col("_prev_reach"))
    data = data.withColumn("_is_start", starts)
    if checkpoint_input:
        data = materialize(data, "sessionize-starts")
    data = running(
        data,
        order=[time, tie],
        keys=keys,
        aggs={out: ("max", F.when(F.col("_is_start"), F.col(time)))},
        inclusive=True,
    )
    return data.drop("_prev_reach", "_is_start", BUCKET)
