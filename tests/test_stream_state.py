"""Streams with keyed state: any reading order, stops and restarts give the batch answer."""

import datetime
import os
import tempfile

import pandas as pd
import pytest
from conftest import data_root, rows
from pyspark.sql import functions as F

from sluice.plans import dictionary, pairs
from sluice.sinks.files import start_parquet_stream
from sluice.sources import dictionary as D
from sluice.sources.tables import stream_table
from sluice.streaming import lookups, sessions
from sluice.streaming.marks import write_mark
from sluice.streaming.state import running_count_stream

FIRST = datetime.datetime(2026, 5, 4, tzinfo=datetime.timezone.utc)


def seconds(n):
    return FIRST + datetime.timedelta(seconds=n)


def land(df, folder, table):
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def forget_last_commit(checkpoint):
    """As after a stop between the output's commit and the checkpoint's: the batch runs again."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def expected_answers(spark, folder, ttl):
    lookup = dictionary.lookup_ttl if ttl else dictionary.lookup_asof
    named = None
    for table in lookups.PROBE_TABLES:
        other = tempfile.mkdtemp(prefix="probes-")
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(f"{other}/code_events.parquet")
        spark.read.parquet(f"{folder}/dict_snapshots.parquet").write.parquet(f"{other}/dict_snapshots.parquet")
        part = lookup(spark, other).select(F.lit(table).alias("source"), "seq", "code", "name")
        named = part if named is None else named.union(part)
    return rows(named.collect())


@pytest.mark.parametrize("dictionary_first", [True, False])
@pytest.mark.parametrize("ttl", [None, 100])
def test_lookup_is_the_same_in_any_reading_order(spark, dictionary_first, ttl):
    source = os.path.join(data_root(), "sf0.001")
    run = tempfile.mkdtemp(prefix="lookup-test-")
    tables = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in ("dict_snapshots", *lookups.PROBE_TABLES)}
    half = FIRST + datetime.timedelta(days=6)
    for name in tables if dictionary_first else reversed(tables):
        time = F.col("snap_ts" if name == "dict_snapshots" else "arrival_ts")
        if name == "dict_snapshots" or dictionary_first:
            land(tables[name].where(time < half), run, name)
            land(tables[name].where(time >= half), run, name)
        else:  # later probes land before earlier ones
            land(tables[name].where(time >= half), run, name)
            land(tables[name].where(time < half), run, name)
        if name == "code_events" and not dictionary_first:
            land(tables["dict_snapshots"].limit(0), run, "dict_snapshots")
            lookups.answer_probes(spark, run, run, ttl_seconds=ttl, complete_to=FIRST, max_files_per_trigger=1)
            assert lookups.read_answers(spark, run).count() == 0
    lookups.answer_probes(spark, run, run, ttl_seconds=ttl, complete_to=half, max_files_per_trigger=1)
    early = rows(lookups.read_answers(spark, run).collect())
    assert lookups.read_answers(spark, run).where(F.col("arrival_ts") >= half).count() == 0 < len(early)
    forget_last_commit(f"{run}/checkpoint")
    lookups.answer_probes(spark, run, run, ttl_seconds=ttl)
    answers = lookups.read_answers(spark, run)
    assert set(early) <= set(rows(answers.collect()))
    assert rows(answers.drop("arrival_ts").collect()) == expected_answers(spark, source, ttl)


def test_expired_names_leave_the_state(spark):
    run = tempfile.mkdtemp(prefix="ttl-test-")
    copies = [(1, seconds(0), line, f"C{line}\tname") for line in range(5)] + [(2, seconds(500), 0, "C0\tother")]
    land(spark.createDataFrame(copies, "version bigint, snap_ts timestamp, line_no bigint, line string"), run, "dict_snapshots")
    probes = [(1, seconds(99.999999), "C0"), (2, seconds(100), "C0"), (3, seconds(500), "C0"), (4, seconds(501), None)]
    land(spark.createDataFrame(probes, "seq bigint, arrival_ts timestamp, record string"), run, "code_events")
    kept = []
    for moment in (0, 50, 150, 550, 700):
        write_mark(spark, f"{run}/marks", seconds(moment))
        writes = D.parse_entries(spark.readStream.schema("version bigint, snap_ts timestamp, line_no bigint, line string").parquet(f"{run}/dict_snapshots.parquet"))
        stream = lookups.lookup_stream(writes, lookups.probe_stream(spark, run, ["code_events"]), f"{run}/marks", ttl_seconds=100, slots=1)
        query = start_parquet_stream(stream, f"{run}/answers", f"{run}/checkpoint")
        query.awaitTermination()
        kept.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    # Five codes and the probe without a code at first, in the end nothing.
    assert kept[0] == 6 and kept[-1] == 0 and kept == sorted(kept, reverse=True)
    names = {r.seq: r.name for r in lookups.read_answers(spark, run).collect()}
    assert names == {1: "name", 2: "no match", 3: "other", 4: "no match"}


def brute_force_matches(frame, gap):
    out = []
    for key, group in frame.sort_values(["arrival_ts", "seq"]).groupby("key"):
        session = (group["arrival_ts"].diff() > pd.Timedelta(seconds=gap)).cumsum()
        for _, part in group.groupby(session):
            sides = [[(r.seq, r.value) for r in part.itertuples() if r.side == side] or [(None, None)] for side in ("left", "right")]
            start = part["arrival_ts"].iloc[0].to_pydatetime()
            out += [(key, start, a[0], b[0], a[1], b[1]) for a in sides[0] for b in sides[1]]
    return rows(out)


def test_session_matches_survive_stops(spark):
    source = spark.read.parquet(os.path.join(data_root(), "sf0.001", "pair_streams.parquet"))
    run = tempfile.mkdtemp(prefix="match-test-")
    cut = datetime.datetime(2026, 5, 10, 12, tzinfo=datetime.timezone.utc)
    for turn, condition in enumerate([F.col("seq") % 3 == 0, F.col("seq") % 3 != 0]):
        land(source.where(condition), run, "pair_streams")
        sessions.match_sessions(spark, run, run, complete_to=FIRST if turn == 0 else cut, max_files_per_trigger=1)
        forget_last_commit(f"{run}/checkpoint")
    early = sessions.read_matches(spark, run).count()
    sessions.match_sessions(spark, run, run)
    found = sessions.read_matches(spark, run)
    frame = source.toPandas()
    frame["value"] = frame["value"].astype(object).where(frame["value"].notna(), None)
    assert rows(found.collect()) == brute_force_matches(frame, 10)
    assert 0 < early < found.count()
    both = found.where("left_seq is not null and right_seq is not null").select("key", "left_seq", "right_seq", "left_value", "right_value")
    assert rows(both.collect()) == rows(pairs.session_join(spark, os.path.join(data_root(), "sf0.001")).collect())


def test_many_tasks_match_the_sessions_of_one_key(spark):
    run = tempfile.mkdtemp(prefix="match-test-")
    # A long session with both sides, a long one with one side, and 300 short ones, all of one key.
    times = [(n * 0.01, "right" if n % 3 == 0 else "left") for n in range(1800)]
    times += [(1000 + n * 0.01, "right") for n in range(1100)]
    times += [(2000 + 20 * (n // 3) + n % 3, "left" if n % 3 else "right") for n in range(900)]
    data = [(n, side, "busy", None if n % 7 == 0 else f"v{n}", seconds(at)) for n, (at, side) in enumerate(times)]
    land(spark.createDataFrame(data, "seq bigint, side string, key string, value string, arrival_ts timestamp").withColumn("ts", F.col("arrival_ts")), run, "pair_streams")
    sessions.match_sessions(spark, run, run)
    found = sessions.read_matches(spark, run)
    frame = pd.DataFrame(data, columns=["seq", "side", "key", "value", "arrival_ts"])
    frame["value"] = frame["value"].astype(object).where(frame["value"].notna(), None)
    assert rows(found.collect()) == brute_force_matches(frame, 10)
    assert found.select(F.input_file_name()).distinct().count() > 1
    assert found.where("session_start < timestamp'2026-05-04 00:10:00+00:00'").select(F.input_file_name()).distinct().count() > 1


def test_traffic_takes_up_new_copies(spark):
    from sluice.streaming.counts import read_traffic, run_traffic_stream

    run = tempfile.mkdtemp(prefix="traffic-test-")
    schema = "version bigint, snap_ts timestamp, line_no bigint, line string"
    for turn, name in enumerate(["Old Land", "New Land"]):
        start = turn * 3600
        land(spark.createDataFrame([(turn, seconds(start), 0, f"C\t{name}")], schema), run, "dict_snapshots")
        probes = [(10 * turn + i, seconds(start + i), code) for i, code in enumerate(["C", "C", "?", None])]
        land(spark.createDataFrame(probes, "seq bigint, arrival_ts timestamp, record string"), run, "code_events")
        run_traffic_stream(spark, run, run, complete_to=seconds(start + 3600))
    counts = sorted((round((r.hour_start.astimezone(datetime.timezone.utc) - FIRST).total_seconds()), r.label, r.probes) for r in read_traffic(spark, run).collect())
    assert counts == [(0, "Old", 2), (0, "no", 2), (3600, "New", 2), (3600, "no", 2)]


def forget_last_output(outputs):
    """As after a stop while the files of a batch were being written: they lie there without a log entry."""
    log = os.path.join(outputs, "_spark_metadata")
    last = max(int(name) for name in os.listdir(log) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(os.path.join(log, name)):
            os.remove(os.path.join(log, name))


def test_cleaning_stream_fills_all_outputs_or_none(spark):
    from sluice.plans import access
    from sluice.streaming import cleaning

    lines = spark.read.parquet(os.path.join(data_root(), "odd", "access_log.parquet"))
    run = tempfile.mkdtemp(prefix="cleaning-test-")
    for turn in range(3):
        land(lines.where(F.pmod(F.xxhash64("seq"), F.lit(3)) == turn), run, "access_log")
        cleaning.clean_access_stream(spark, run, f"{run}/outputs", f"{run}/checkpoint", max_files_per_trigger=1)
        if turn == 1:  # the batch runs again; the files it wrote first belong to no batch
            forget_last_output(f"{run}/outputs")
            forget_last_commit(f"{run}/checkpoint")
    messages = cleaning.read_messages(spark, f"{run}/outputs").select("seq", *access.RECORD_COLUMNS)
    assert rows(messages.collect()) == rows(access.clean_records(lines).drop("route").collect())
    assert rows(cleaning.read_rejects(spark, f"{run}/outputs").collect()) == rows(access.rejected_lines(lines).collect())
    counts = {r["output"]: r["count"] for r in cleaning.read_outputs(spark, f"{run}/outputs").groupBy("output").count().collect()}
    assert set(counts) == {"dwd_access_shop", "dwd_access_sns", "rejects"} and sum(counts.values()) == lines.count()


def test_history_has_no_gaps_and_agrees_with_the_lookup(spark):
    folder = os.path.join(data_root(), "odd")
    periods = dictionary.dict_history(spark, folder).collect()
    by_code = {}
    for p in sorted(periods, key=lambda p: (p.code, p.valid_from)):
        before = by_code.get(p.code)
        assert before is None or (before.valid_to == p.valid_from and before.name != p.name)
        assert p.valid_to is None or p.valid_to > p.valid_from
        by_code[p.code] = p
    assert all(p.valid_to is None for p in by_code.values())
    for r in dictionary.lookup_asof(spark, folder).join(spark.read.parquet(f"{folder}/code_events.parquet"), "seq").collect():
        names = [p.name for p in periods if p.code == r.code and p.valid_from <= r.arrival_ts and (p.valid_to is None or r.arrival_ts < p.valid_to)]
        assert (names or ["no match"]) == [r.name]


def test_catalogue_holds_the_latest_state(spark):
    from sluice.plans import service

    folder = os.path.join(data_root(), "odd")
    times = {(r.seq, r.item_pos): r.time for r in service.service_log_items(spark, folder).collect()}
    served = {}
    for r in service.conform_types(spark, folder).collect():
        if r.goodsId is not None:
            served.setdefault(r.goodsId, []).append(((times[r.seq, r.item_pos], r.seq, r.item_pos), r))
    found = {r.goodsId: r for r in service.goods_catalog(spark, folder).collect()}
    assert set(found) == set(served) and found
    for goods, states in served.items():
        (time, _, _), latest = max(states, key=lambda s: s[0])
        row = found[goods]
        assert (row.last_time, row.times_served) == (time, len(states))
        assert [row[n] for n, _ in service.GOODS_FIELDS] == [latest[n] for n, _ in service.GOODS_FIELDS]


def test_running_count_carries_every_time_unchanged(spark):
    run = tempfile.mkdtemp(prefix="running-count-test-")
    far = datetime.datetime(3000, 1, 1, 5, tzinfo=datetime.timezone.utc)
    lines = [(4, None, "a"), (1, seconds(0.000001), "a"), (3, far, "a"), (2, seconds(5), ""), (5, None, None), (5, seconds(1), "b")]
    schema = "seq bigint, arrival_ts timestamp, value string"
    for part in (lines, [(9, far, "a"), (7, None, "a"), (8, None, "c")]):
        land(spark.createDataFrame(part, schema), f"{run}/in", "word_lines")
        stream = stream_table(spark, f"{run}/in", "word_lines")
        counted = running_count_stream(stream, "value", ["seq"], ["seq", "value", "arrival_ts"])
        start_parquet_stream(counted, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    got = spark.read.parquet(f"{run}/out").select("seq", "value", F.unix_micros("arrival_ts"), "count")
    micros = lambda t: (t - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)) // datetime.timedelta(microseconds=1)
    expected = [
        (1, "a", micros(seconds(0.000001)), 1), (2, "", micros(seconds(5)), 1), (3, "a", micros(far), 2), (4, "a", None, 3), (5, None, None, 1),
        (5, "b", micros(seconds(1)), 1), (7, "a", None, 4), (8, "c", None, 1), (9, "a", micros(far), 5),
    ]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
