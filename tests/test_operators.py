"""Ordered and windowed operators against brute-force answers on rows built here."""

import datetime
import random

import pandas as pd
from conftest import rows
from pyspark.sql import functions as F

from sluice.operators import enrich
from sluice.operators.ordered import running
from sluice.operators.sessions import sessionize
from sluice.sinks.files import materialize

UTC = datetime.timezone.utc


def test_running_matches_brute_force_with_hot_key_and_nulls(spark):
    rng = random.Random(7)
    data = []
    for seq in range(3000):
        key = "hot" if rng.random() < 0.4 else (None if rng.random() < 0.05 else f"k{rng.randint(0, 30)}")
        value = None if rng.random() < 0.1 else rng.randint(-5, 50)
        data.append((seq * 7 + rng.randint(0, 3), key, value))
    df = spark.createDataFrame(data, "seq bigint, key string, v bigint")
    got = running(df, order=["seq"], keys=["key"], buckets=13, aggs={
        "s": ("sum", F.col("v")), "m": ("max", F.col("v")), "c": ("sum", F.lit(1))}, inclusive=True)
    got = {r["seq"]: (r["s"], r["m"], r["c"]) for r in got.collect()}
    expected = {}
    state = {}
    for seq, key, value in sorted(data):
        s, m, c = state.get(key, (None, None, 0))
        if value is not None:
            s = value if s is None else s + value
            m = value if m is None else max(m, value)
        c += 1
        state[key] = (s, m, c)
        expected[seq] = (s, m, c)
    assert got == expected


def test_running_exclusive_global_order(spark):
    data = [(i, (i * 37) % 101) for i in range(500)]
    df = spark.createDataFrame(data, "seq bigint, ts bigint")
    got = running(df, order=["seq"], aggs={"before": ("max", F.col("ts"))}, inclusive=False, buckets=7)
    got = dict((r["seq"], r["before"]) for r in got.collect())
    best = None
    for seq, ts in data:
        assert got[seq] == best
        best = ts if best is None else max(best, ts)


def test_sessionize_matches_brute_force_dynamic_gaps(spark):
    rng = random.Random(3)
    rows, t = [], 0
    for seq in range(2000):
        t += rng.choice([0, 1, 2, 2, 3, 5, 40])
        rows.append((seq, "hot" if rng.random() < 0.5 else f"k{rng.randint(0, 5)}", t, rng.choice([2, 3])))
    df = spark.createDataFrame(rows, "seq bigint, key string, t bigint, gap bigint")
    got = sessionize(df, keys=["key"], time="t", tie="seq", reach=F.col("t") + F.col("gap"), buckets=9)
    got = {r["seq"]: r["session_start"] for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["seq", "key", "t", "gap"]).sort_values(["key", "t", "seq"])
    for _, group in pdf.groupby("key"):
        reach, start = None, None
        for seq, t, gap in zip(group.seq, group.t, group.gap):
            if reach is None or t > reach:
                start = t
            reach = t + gap if reach is None else max(reach, t + gap)
            assert got[seq] == start


def tick_rows(spark, values, key="k"):
    base = datetime.datetime(2026, 5, 4, tzinfo=UTC)
    data = [(i, key, n, base + datetime.timedelta(seconds=s)) for i, (n, s) in enumerate(values)]
    return spark.createDataFrame(data, "seq bigint, key string, n bigint, ts timestamp")


def test_window_examples(spark):
    from sluice.plans.ticks import window_sums

    ticks = tick_rows(spark, [(n, n - 1) for n in range(1, 21)])
    offset = sorted(r["sum_n"] for r in window_sums(ticks, "10 seconds", start="9 seconds").collect())
    assert offset == sorted([45, 145, 20])
    tumbling = [r["sum_n"] for r in window_sums(ticks, "5 seconds").orderBy("window_start").collect()]
    assert tumbling == [15, 40, 65, 90]
    ones = tick_rows(spark, [(1, s) for s in range(20)])
    sliding = [r["sum_n"] for r in window_sums(ones, "10 seconds", "5 seconds", with_last=True)
               .orderBy("window_start").collect()]
    assert sliding == [5, 10, 10, 10, 5]


def test_dynamic_session_example(spark):
    from sluice.plans.ticks import session_sums

    ticks = tick_rows(spark, [(n, s) for n, s in zip(range(1, 11), [0, 1, 2, 3, 4, 7, 8, 9, 10, 11])])
    gap = F.when(F.col("n") % 5 == 0, F.make_dt_interval(secs=F.lit(2.5))).otherwise(
        F.make_dt_interval(secs=F.lit(2)))
    got = session_sums(ticks, gap).orderBy("session_start").collect()
    assert [r["sum_n"] for r in got] == [15, 40]
    base = datetime.datetime(2026, 5, 4, tzinfo=UTC)
    ends = [r["session_end"].astimezone(UTC) if r["session_end"].tzinfo else r["session_end"].replace(tzinfo=UTC)
            for r in got]
    assert ends == [base + datetime.timedelta(seconds=6.5), base + datetime.timedelta(seconds=13.5)]


def test_session_pairs_and_groups_example(spark):
    from sluice.plans.pairs import flush_bursts, session_groups, session_pairs

    base = datetime.datetime(2026, 5, 4, tzinfo=UTC)
    data = [(1, "left", "a", "l0", 0), (2, "left", "a", "l2", 2), (3, "left", "a", "l30", 30),
            (4, "right", "a", "r4", 4), (5, "right", "b", "r5", 5)]
    df = spark.createDataFrame(
        [(s, side, k, v, base + datetime.timedelta(seconds=t), base + datetime.timedelta(seconds=t))
         for s, side, k, v, t in data],
        "seq bigint, side string, key string, value string, ts timestamp, arrival_ts timestamp")
    pairs = sorted((r["left_seq"], r["right_seq"]) for r in session_pairs(df).collect())
    assert pairs == [(1, 4), (2, 4)]
    groups = sorted((r["key"], tuple(r["left_values"]), tuple(r["right_values"])) for r in session_groups(df).collect())
    assert groups == [("a", ("l0", "l2"), ("r4",)), ("a", ("l30",), ()), ("b", (), ("r5",))]
    flushed = sorted((r["key"], r["text"]) for r in flush_bursts(df, "arrival_ts", 3).collect())
    assert flushed == [("a", "l0\tl2\tr4"), ("a", "l30"), ("b", "r5")]


def test_watermark_example(spark):
    from sluice.plans.ticks import with_watermark

    base = datetime.datetime(2026, 5, 4, tzinfo=UTC)
    data = [(1, base + datetime.timedelta(seconds=s), m) for s, m in [(1, True), (30, False), (25, False), (3, False)]]
    data = [(i + 1, ts, marker) for i, (_, ts, marker) in enumerate(data)]
    df = spark.createDataFrame(data, "seq bigint, ts timestamp, marker boolean")
    one = F.make_dt_interval(secs=F.lit(1))
    periodic = [r["is_late"] for r in with_watermark(df, F.col("ts"), one).orderBy("seq").collect()]
    bounded = [r["is_late"] for r in with_watermark(df, F.col("ts"), F.make_dt_interval(secs=F.lit(10))).orderBy("seq").collect()]
    punctuated = [r["is_late"] for r in with_watermark(df, F.when(F.col("marker"), F.col("ts")), one).orderBy("seq").collect()]
    assert periodic == [False, False, True, True]
    assert bounded == [False, False, False, True]
    assert punctuated == [False, False, False, False]


def test_lookup_variants_agree_with_ttl_example(spark):
    from sluice.operators import enrich as E

    base = datetime.datetime(2026, 5, 4, tzinfo=UTC)

    def at(s):
        return base + datetime.timedelta(seconds=s)

    maps = spark.createDataFrame(
        [(1, at(1), "CN", "中国 Asia"), (2, at(102), "CN", "China Asia")],
        "version bigint, snap_ts timestamp, code string, name string")
    intervals = E.history(maps)
    events = spark.createDataFrame(
        [(1, at(0), "CN"), (3, at(100), "CN"), (4, at(101), "CN"), (6, at(103), "CN"), (7, at(104), "ZZ"),
         (8, at(105), None)],
        "seq bigint, arrival_ts timestamp, code string")
    expected = {1: "no match", 3: "中国 Asia", 4: "中国 Asia", 6: "China Asia", 7: "no match", 8: "no match"}
    variants = [
        E.lookup_asof(events, intervals, "code", "arrival_ts"),
        E.lookup_salted(events, intervals, "code", "arrival_ts", "seq", fanout=6),
        E.lookup_copartitioned(events, intervals, "code", "arrival_ts", "seq", rule=E.contains_cn, spread=3),
    ]
    for variant in variants:
        assert {r["seq"]: r["name"] for r in variant.collect()} == expected
    ttl = E.lookup_ttl(events, maps, "code", "arrival_ts", 100)
    assert {r["seq"]: r["name"] for r in ttl.collect()}[4] == "no match"


def test_history_starts_intervals_only_where_a_name_changes(spark):
    from sluice.operators import enrich as E

    base = datetime.datetime(2026, 5, 4, tzinfo=UTC)
    names = ["old", "old", None, None, "new", "new", "old"]
    maps = spark.createDataFrame(
        [(v, base + datetime.timedelta(seconds=60 * v), "CN", name) for v, name in enumerate(names)],
        "version bigint, snap_ts timestamp, code string, name string")
    intervals = sorted(E.history(maps).collect(), key=lambda r: r["valid_from"])
    assert [r["name"] for r in intervals] == ["old", None, "new", "old"]
    assert [r["valid_to"] for r in intervals] == [r["valid_from"] for r in intervals[1:]] + [None]
    events = spark.createDataFrame([(1, base + datetime.timedelta(seconds=119), "CN")],
                                   "seq bigint, arrival_ts timestamp, code string")
    assert E.lookup_ttl(events, maps, "code", "arrival_ts", 100).first()["name"] == "old"
    assert E.lookup_ttl(events, maps, "code", "arrival_ts", 50).first()["name"] == E.NO_MATCH


def test_running_with_many_fine_buckets(spark):
    rng = random.Random(11)
    data = [(i * 3 + rng.randint(0, 2), "hot" if rng.random() < 0.5 else "cold", rng.randint(0, 9)) for i in range(4000)]
    df = spark.createDataFrame(data, "seq bigint, key string, v bigint")
    got = running(df, order=["seq"], keys=["key"], aggs={"s": ("sum", F.col("v"))}, buckets=3000)
    got = {r["seq"]: r["s"] for r in got.collect()}
    totals = {}
    for seq, key, value in sorted(data):
        totals[key] = totals.get(key, 0) + value
        assert got[seq] == totals[key]


def test_running_over_timestamps_with_fine_buckets(spark):
    base = datetime.datetime(2026, 5, 4, tzinfo=UTC)
    data = [(i, base + datetime.timedelta(milliseconds=(i * 7919) % 100_000)) for i in range(3000)]
    df = spark.createDataFrame(data, "seq bigint, ts timestamp")
    got = running(df, order=["ts", "seq"], aggs={"c": ("sum", F.lit(1))}, buckets=2500)
    ordered = sorted(data, key=lambda r: (r[1], r[0]))
    expected = {seq: i + 1 for i, (seq, _) in enumerate(ordered)}
    assert {r["seq"]: r["c"] for r in got.collect()} == expected


def test_merged_lookup_equals_the_interval_join(spark):
    rng = random.Random(4)
    start = datetime.datetime(2026, 5, 4, tzinfo=datetime.timezone.utc)
    moment = lambda: start + datetime.timedelta(seconds=rng.randrange(3000))
    copies = sorted({(moment(), rng.choice(["A", "A", "A", "B"])) for _ in range(1500)})
    maps = spark.createDataFrame([(v, t, c, f"name {v % 7}") for v, (t, c) in enumerate(copies)], "version long, snap_ts timestamp, code string, name string")
    # Two versions at one instant: the later one counts.
    maps = maps.unionByName(maps.where("version % 5 = 0").withColumn("version", F.col("version") + 0.5).withColumn("name", F.lit("last")))
    events = spark.createDataFrame([(i, rng.choice(["A", "A", "B", "C", None]), moment()) for i in range(3000)], "seq long, code string, at timestamp")
    intervals = materialize(enrich.history(maps), "history")
    joined, merged, chosen = (f(events, intervals, "code", "at") for f in (enrich.lookup_asof, enrich.lookup_merged, enrich.lookup_by_size))
    assert rows(joined.collect()) == rows(merged.collect()) == rows(chosen.collect())
