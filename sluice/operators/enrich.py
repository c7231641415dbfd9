"""Enrichment of events against a changing dictionary, as of each event's arrival.

The dictionary's history becomes intervals: per code, each change of its name gives
``[valid_from, valid_to)``, ``valid_to`` being the read time of the next change.  An
event takes the interval of its exact code that contains its arrival time, so updates
at the same instant count as earlier, codes dropped from later copies keep their
last name and answers never change afterwards.  With the history as a table,
every variant below is an equi-join on the code plus a range condition:

* ``lookup_asof`` lets Spark choose: it broadcasts the history when its bytes are
  few and otherwise splits a hot code's partition (skew join).
* ``lookup_merged`` merges both sides in time order, for codes that change very often;
  ``lookup_by_size`` chooses between the two.
* ``lookup_salted`` spreads events over ``n`` salts and copies the history ``n`` times.
* ``lookup_copartitioned`` places both sides by a custom rule before joining.
* ``lookup_ttl`` expires a name a fixed time after its last write, changed or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.ordered import running
from sluice.sinks.files import materialize

NO_MATCH = "no match"
#: Changes of a code with which each of its events may be compared.
MOST_CHANGES = 1000


def history(maps: DataFrame) -> DataFrame:
    """Intervals ``(code, valid_from, valid_to, name)`` from per-version code maps.

    ``maps`` holds ``version``, ``snap_ts``, ``code`` and ``name``.  Copies that repeat
    a code's name start no new interval, so the history grows with changes, not copies.
    """
    per_code = Window.partitionBy("code").orderBy("version")
    changes = maps.select(
        "code", "version", "snap_ts", "name",
        F.lag(F.struct("name")).over(per_code).alias("_before"),
    ).where(~F.struct("name").eqNullSafe(F.col("_before")))
    return changes.select(
        "code",
        F.col("snap_ts").alias("valid_from"),
        F.lead("snap_ts").over(per_code).alias("valid_to"),
        "name",
    )


def _in_interval(at: Column, valid_from: Column, valid_to: Column) -> Column:
    return (valid_from <= at) & (valid_to.isNull() | (at < valid_to))


def lookup_asof(events: DataFrame, intervals: DataFrame, key: str, at: str,
                default: str = NO_MATCH) -> DataFrame:
    """Add ``name``: the dictionary name of ``key`` current at time ``at``, else ``default``."""
    h = intervals.select(
        F.col("code").alias("_code"), F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"), F.col("name").alias("_name"),
    )
    condition = (F.col(key) == F.col("_code")) & _in_interval(F.col(at), F.col("_from"), F.col("_to"))
    joined = events.join(h, condition, "left")
    return joined.select(*events.columns, F.coalesce(F.col("_name"), F.lit(default)).alias("name"))


def lookup_merged(events: DataFrame, intervals: DataFrame, key: str, at: str, default: str = NO_MATCH) -> DataFrame:
    """``lookup_asof`` by merging events and changes in time order, each row read once.

    A running maximum per code carries the latest change along, over ranges of time when a
    code is hot.  So the work doesn't grow with a code's number of changes times its events.
    """
    end = F.coalesce("valid_to", F.lit("9999-12-31 00:00:00").cast("timestamp"))
    change = F.struct("valid_from", end.alias("valid_to"), "name")  # of two changes at one instant the later one lasts
    changes = intervals.select(
        F.col("code").alias("_key"), F.col("valid_from").alias("_at"), F.lit(0).alias("_turn"), change.alias("_change")
    )
    rows = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_turn"), F.struct("*").alias("_event"))
    merged = materialize(rows.unionByName(changes, allowMissingColumns=True), "lookup-merge")
    carried = running(merged, order=["_at", "_turn"], keys=["_key"], aggs={"_last": ("max", F.col("_change"))})
    name = F.when(F.col("_key").isNotNull(), F.col("_last.name"))
    return carried.where(F.col("_turn") == 1).select("_event.*", F.coalesce(name, F.lit(default)).alias("name"))


def lookup_by_size(events: DataFrame, intervals: DataFrame, key: str, at: str, default: str = NO_MATCH) -> DataFrame:
    """``lookup_asof`` while no code has more than ``MOST_CHANGES`` changes, else ``lookup_merged``; equal answers.

    ``intervals`` should be a stored table, as it is counted first.
    """
    most = intervals.groupBy("code").count().agg(F.max("count")).first()[0] or 0
    lookup = lookup_asof if most <= MOST_CHANGES else lookup_merged
    return lookup(events, intervals, key, at, default)


def lookup_ttl(events: DataFrame, maps: DataFrame, key: str, at: str, ttl_seconds: int,
               default: str = NO_MATCH) -> DataFrame:
    """``lookup_asof`` where a name holds for ``ttl_seconds`` after each write; reads never renew it.

    Every version that lists a code writes it.  A write can only answer events in its own
    slot of ``ttl_seconds`` or the next, so both sides join on code and slot, and an event
    meets the few writes near it however long the history is.
    """
    per_code = Window.partitionBy("code").orderBy("version")

    def slot(moment: Column) -> Column:
        return F.floor(F.unix_micros(moment) / F.lit(ttl_seconds * 1_000_000))

    written = F.col("snap_ts")
    writes = maps.select(
        F.col("code").alias("_code"), written.alias("_from"), F.lead("snap_ts").over(per_code).alias("_to"),
        F.col("name").alias("_name"),
    ).select("*", F.explode(F.array(slot(F.col("_from")), slot(F.col("_from")) + 1)).alias("_slot"))
    condition = (
        (F.col(key) == F.col("_code")) & (slot(F.col(at)) == F.col("_slot"))
        & _in_interval(F.col(at), F.col("_from"), F.col("_to"))
        & (F.col(at) < F.col("_from") + F.make_dt_interval(secs=F.lit(ttl_seconds)))
    )
    joined = events.join(writes, condition, "left")
    return joined.select(*events.columns, F.coalesce(F.col("_name"), F.lit(default)).alias("name"))


def salt_of(column: str, fanout: int) -> Column:
    """A deterministic salt in ``[0, fanout)`` from a row id, so retries agree."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(fanout)).cast("int")


def lookup_salted(events: DataFrame, intervals: DataFrame, key: str, at: str, row_id: str,
                  fanout: int = 6, default: str = NO_MATCH) -> DataFrame:
    """Skew-resistant ``lookup_asof``: events take one of ``fanout`` salts, the history all of them.

    Every event meets exactly one copy of its code's history, so no row is lost
    or repeated, and a hot code spreads over ``fanout`` join partitions.
    """
    salted_events = events.withColumn("_salt", salt_of(row_id, fanout))
    copies = intervals.select(
        F.col("code").alias("_code"), F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"), F.col("name").alias("_name"),
        F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("_salt_h"),
    )
    condition = (
        (F.col(key) == F.col("_code")) & (F.col("_salt") == F.col("_salt_h"))
        & _in_interval(F.col(at), F.col("_from"), F.col("_to"))
    )
    joined = salted_events.join(copies, condition, "left")
    return joined.select(*events.columns, F.coalesce(F.col("_name"), F.lit(default)).alias("name"))


def lookup_copartitioned(events: DataFrame, intervals: DataFrame, key: str, at: str, row_id: str,
                         rule: "callable", groups: int = 2, spread: int = 4,
                         default: str = NO_MATCH) -> DataFrame:
    """``lookup_asof`` with both sides placed by ``rule(code) -> group`` before the join.

    Group ``g`` owns partitions ``g*spread .. g*spread+spread-1``: events pick one
    by a salt of their row id and the history is copied to each of them.  Both
    sides are hash-partitioned on that placement, and the join on
    (placement, code) reuses it instead of shuffling again.
    """
    partitions = groups * spread
    placed_events = events.withColumn(
        "_place", rule(F.col(key)) * spread + salt_of(row_id, spread)
    ).repartition(partitions, "_place")
    placed_history = intervals.select(
        F.col("code").alias("_code"), F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"), F.col("name").alias("_name"),
        F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("_copy"),
    ).withColumn("_place_h", rule(F.col("_code")) * spread + F.col("_copy")).repartition(
        partitions, "_place_h"
    )
    condition = (
        (F.col("_place") == F.col("_place_h")) & (F.col(key) == F.col("_code"))
        & _in_interval(F.col(at), F.col("_from"), F.col("_to"))
    )
    joined = placed_events.join(placed_history, condition, "left")
    return joined.select(*events.columns, F.coalesce(F.col("_name"), F.lit(default)).alias("name"))


def contains_cn(code: Column) -> Column:
    """Placement rule: codes containing ``CN`` (case-sensitive) go to group 0, others to 1."""
    return F.when(F.coalesce(code.contains("CN"), F.lit(False)), F.lit(0)).otherwise(F.lit(1))
