"""Running aggregates in a global or per-key order, without a single-task window.

A window ordered over a whole table, or partitioned by a key that holds a third
of the rows, runs on one task.  ``running`` avoids that:

1. The order column is cut into buckets: quantile ranges from
   ``percentile_approx`` (the driver receives only the cut points), each split
   into equal-width slots, so the bucket count can follow the partition count.
2. Each (key, range) is aggregated with map-side combine; a prefix over the
   ranges of each key gives the carry-in of every range.  That table holds at
   most one row per (key, range), and at most one row per range without keys.
3. The carry-ins join back (broadcast without keys: its size is the bucket
   count) and a window partitioned by (key, range) finishes the scan.

So every task holds one range of one key, however skewed keys or time are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_range_bucket"
MAX_RANGES = 1024

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def default_buckets(df: DataFrame) -> int:
    """One bucket per shuffle partition, so each window task holds about one bucket."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _position(column: Column, data_type: T.DataType) -> Column:
    """A bigint that orders like ``column`` (timestamps as epoch microseconds)."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(column.cast("timestamp"))
    if isinstance(data_type, T.DateType):
        return F.unix_date(column).cast("bigint")
    return column.cast("bigint")


def range_bounds(df: DataFrame, column: str, ranges: int) -> tuple[list[int], int, int]:
    """Increasing quantile cut points of ``column`` plus its minimum and maximum.

    The driver receives at most ``ranges + 1`` numbers.
    """
    position = _position(F.col(column), df.schema[column].dataType)
    probabilities = [i / ranges for i in range(1, ranges)] or [0.5]
    accuracy = max(10_000, 20 * ranges)
    row = df.select(
        F.percentile_approx(position, probabilities, accuracy).alias("q"),
        F.min(position).alias("lo"), F.max(position).alias("hi"),
    ).first()
    if row is None or row["lo"] is None:
        return [], 0, 0
    cuts = sorted({v for v in (row["q"] or []) if v is not None and row["lo"] < v <= row["hi"]})
    return (cuts if ranges > 1 else []), row["lo"], row["hi"]


def _tree(value: Column, cuts: Sequence[int], lo: int, hi: int) -> Column:
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(value < F.lit(cuts[mid - 1]), _tree(value, cuts, lo, mid - 1)).otherwise(_tree(value, cuts, mid, hi))


def bucket_of(position: Column, cuts: Sequence[int], low: int, high: int, per_range: int) -> Column:
    """Bucket of a position: its quantile range times ``per_range`` plus an equal-width slot.

    The range comes from a balanced comparison tree over the cuts (depth at most
    log2 of the range count); each range is then split into ``per_range`` slots of
    equal width, looked up from constant arrays.  The result never decreases as
    the position grows, which is all the running scans need.
    """
    coarse = _tree(position, cuts, 0, len(cuts))
    if per_range <= 1:
        return coarse
    starts = [low] + list(cuts)
    ends = list(cuts) + [high + 1]
    widths = [max(1, -(-(e - s) // per_range)) for s, e in zip(starts, ends)]
    start = F.element_at(F.array(*[F.lit(v) for v in starts]), coarse + 1)
    width = F.element_at(F.array(*[F.lit(v) for v in widths]), coarse + 1)
    slot = F.least(F.greatest(F.floor((position - start) / width), F.lit(0)), F.lit(per_range - 1))
    return coarse * per_range + slot.cast("int")


def with_buckets(df: DataFrame, column: str, buckets: int | None = None, name: str = BUCKET) -> DataFrame:
    """Add a bucket column over ``column`` so that later scans share one cut."""
    wanted = buckets or default_buckets(df)
    ranges = max(1, min(MAX_RANGES, wanted))
    per_range = max(1, -(-wanted // ranges))
    cuts, low, high = range_bounds(df, column, ranges)
    position = _position(F.col(column), df.schema[column].dataType)
    return df.withColumn(name, bucket_of(position, cuts, low, high, per_range))


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def running(
    df: DataFrame,
    order: Sequence[str],
    aggs: dict[str, tuple[str, Column]],
    keys: Sequence[str] = (),
    inclusive: bool = True,
    buckets: int | None = None,
    bucket: str = BUCKET,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add running aggregates over rows in ``order`` (within ``keys`` when given).

    ``aggs`` maps an output name to ``(kind, expression)`` with kind ``sum``,
    ``max`` or ``min``.  With ``inclusive`` the current row counts, otherwise only
    rows before it.  Rows must be totally ordered by ``order``; the first order
    column decides the range buckets, so ties on it stay in one bucket.
    """
    keys = list(keys)
    order = list(order)
    columns = df.columns
    data = df if bucket in df.columns else with_buckets(df, order[0], buckets, bucket)
    names = list(aggs)
    values = {n: f"_run_value_{i}" for i, n in enumerate(names)}
    data = data.select("*", *[aggs[n][1].alias(values[n]) for n in names])

    totals = data.groupBy(*keys, bucket).agg(
        *[_AGG[aggs[n][0]](values[n]).alias(values[n]) for n in names]
    )
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = {n: f"_run_carry_{i}" for i, n in enumerate(names)}
    key_alias = {k: f"_run_key_{i}" for i, k in enumerate(keys)}
    carries = totals.select(
        *[F.col(k).alias(key_alias[k]) for k in keys],
        F.col(bucket).alias("_run_bucket"),
        *[_AGG[aggs[n][0]](values[n]).over(before).alias(carry[n]) for n in names],
    )
    if keys:
        condition = [data[k].eqNullSafe(carries[key_alias[k]]) for k in keys]
        joined = data.join(carries, condition + [data[bucket] == carries["_run_bucket"]], "left")
    else:
        joined = data.join(F.broadcast(carries), data[bucket] == carries["_run_bucket"], "left")

    frame_end = 0 if inclusive else -1
    within = (
        Window.partitionBy(*keys, bucket)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    kept = columns + ([bucket] if keep_bucket and bucket not in columns else [])
    return joined.select(
        *[F.col(c) if c != bucket else data[bucket] for c in kept],
        *[
            _combine(aggs[n][0], F.col(carry[n]), _AGG[aggs[n][0]](values[n]).over(within)).alias(n)
            for n in names
        ],
    )
