"""Stream jobs resumed from their checkpoints: nothing lost, nothing repeated."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_root, rows
from sluice.plans import access
from sluice.sources import dictionary as D
from sluice.streaming.dictionary_feed import read_feed, run_resumable_feed



def test_dictionary_feed_resumes_without_repeats(spark):
    source = os.path.join(data_root(), "sf0.001", "dict_snapshots.parquet")
    snapshots = spark.read.parquet(source)
    versions = sorted(r[0] for r in snapshots.select("version").distinct().collect())
    run = tempfile.mkdtemp(prefix="feed-test-")
    incoming = os.path.join(run, "incoming")
    os.makedirs(incoming)
    half = versions[len(versions) // 2]
    for part, condition in enumerate([F.col("version") <= half, F.col("version") > half]):
        snapshots.where(condition).coalesce(1).write.parquet(os.path.join(run, f"stage{part}"))
        for name in os.listdir(os.path.join(run, f"stage{part}")):
            if name.endswith(".parquet"):
                os.renames(os.path.join(run, f"stage{part}", name), os.path.join(incoming, "dict_snapshots.parquet", f"{part}.parquet"))
        run_resumable_feed(spark, incoming, f"{run}/feed", f"{run}/state", f"{run}/checkpoint")
    run_resumable_feed(spark, incoming, f"{run}/feed", f"{run}/state", f"{run}/checkpoint")
    got = rows(read_feed(spark, f"{run}/feed", f"{run}/state").collect())
    expected = rows(D.change_feed(snapshots).collect())
    assert got == expected


def test_access_landing_resumes_without_repeats(spark):
    source = os.path.join(data_root(), "sf0.001", "access_log.parquet")
    lines = spark.read.parquet(source)
    run = tempfile.mkdtemp(prefix="landing-test-")
    incoming = os.path.join(run, "incoming")
    os.makedirs(incoming)
    cut = lines.approxQuantile("seq", [0.5], 0.0)[0]
    for part, condition in enumerate([F.col("seq") <= cut, F.col("seq") > cut]):
        lines.where(condition).coalesce(1).write.parquet(os.path.join(run, f"stage{part}"))
        for name in os.listdir(os.path.join(run, f"stage{part}")):
            if name.endswith(".parquet"):
                os.renames(os.path.join(run, f"stage{part}", name), os.path.join(incoming, "access_log.parquet", f"{part}.parquet"))
        access.land_access_stream(spark, incoming, f"{run}/warehouse", f"{run}/rejects", f"{run}/checkpoint")
    landed = spark.read.schema(access.WAREHOUSE_SCHEMA).parquet(f"{run}/warehouse").select(*access.RECORD_COLUMNS)
    expected = access.clean_records(lines).select(*access.RECORD_COLUMNS)
    assert rows(landed.collect()) == rows(expected.collect())
    rejects = spark.read.parquet(f"{run}/rejects")
    assert rejects.count() == access.rejected_lines(lines).count()


def test_word_count_stream_equals_batch(spark):
    from sluice.plans.text import count_words
    from sluice.streaming.counts import read_current, run_word_count_stream

    source = os.path.join(data_root(), "sf0.001")
    run = tempfile.mkdtemp(prefix="wordcount-test-")
    run_word_count_stream(spark, source, f"{run}/counts", f"{run}/checkpoint")
    got = read_current(spark, f"{run}/counts", "word string, count bigint")
    expected = count_words(spark.read.parquet(os.path.join(source, "word_lines.parquet")))
    assert rows(got.collect()) == rows(expected.collect())


def test_status_sum_stream_equals_batch(spark):
    from sluice.plans.status import page_sums
    from sluice.streaming.counts import read_current, run_status_sum_stream

    source = os.path.join(data_root(), "sf0.001")
    run = tempfile.mkdtemp(prefix="status-test-")
    run_status_sum_stream(spark, source, f"{run}/sums", f"{run}/checkpoint")
    got = read_current(spark, f"{run}/sums", "status string, page_id_sum bigint")
    expected = page_sums(spark.read.parquet(os.path.join(source, "status_events.parquet")))
    assert rows(got.collect()) == rows(expected.collect())


def _land_in_two_parts(spark, table, folder, run, cut_column="seq", share=0.5):
    """Write one raw table as two files, split by ``cut_column``, landing them one at a time."""
    df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    cut = df.approxQuantile(cut_column, [share], 0.0)[0]
    incoming = os.path.join(run, "incoming")
    os.makedirs(incoming, exist_ok=True)
    for part, condition in enumerate([F.col(cut_column) <= cut, F.col(cut_column) > cut]):
        stage = os.path.join(run, f"stage-{table}-{part}")
        df.where(condition).coalesce(1).write.parquet(stage)
        for name in os.listdir(stage):
            if name.endswith(".parquet"):
                os.renames(os.path.join(stage, name), os.path.join(incoming, f"{table}.parquet", f"{part}.parquet"))
        yield incoming


def test_line_count_stream_resumes_with_state(spark):
    from sluice.plans.text import running_line_counts, run_line_count_stream

    folder = os.path.join(data_root(), "sf0.001")
    run = tempfile.mkdtemp(prefix="linecount-test-")
    for incoming in _land_in_two_parts(spark, "word_lines", folder, run):
        run_line_count_stream(spark, incoming, f"{run}/out", f"{run}/checkpoint")
    schema = "seq bigint, word string, count bigint, year string, mmdd string, hour string"
    got = spark.read.schema(schema).parquet(f"{run}/out")
    expected = running_line_counts(spark.read.parquet(os.path.join(folder, "word_lines.parquet")))
    assert rows(got.collect()) == rows(expected.collect())


def test_inactivity_flush_stream_clears_buffers(spark):
    import datetime

    from sluice.plans.pairs import flush_bursts
    from sluice.sinks.files import read_parquet, run_parquet_stream
    from sluice.streaming.state import inactivity_flush_stream

    run = tempfile.mkdtemp(prefix="flush-test-")
    base = datetime.datetime(2026, 5, 4, tzinfo=datetime.timezone.utc)
    data = [(1, "left", "a", "x", 0), (2, "left", "a", "y", 2), (3, "right", "a", None, 4),
            (4, "right", "b", "z", 5), (5, "left", "a", "w", 30), (6, "left", "a", "far", 10_000),
            (7, "left", "b", "far", 10_000)]
    frame = spark.createDataFrame(
        [(s, side, k, v, base + datetime.timedelta(seconds=t), base + datetime.timedelta(seconds=t))
         for s, side, k, v, t in data],
        "seq bigint, side string, key string, value string, ts timestamp, arrival_ts timestamp")
    incoming = os.path.join(run, "incoming")
    for part, condition in enumerate([F.col("seq") <= 5, F.col("seq") > 5]):
        frame.where(condition).coalesce(1).write.mode("append").parquet(os.path.join(run, f"stage{part}"))
        for name in os.listdir(os.path.join(run, f"stage{part}")):
            if name.endswith(".parquet"):
                os.makedirs(incoming, exist_ok=True)
                os.renames(os.path.join(run, f"stage{part}", name), os.path.join(incoming, "pair_streams.parquet", f"{part}.parquet"))
    from sluice.sources.tables import stream_table

    stream = stream_table(spark, incoming, "pair_streams", max_files_per_trigger=1).withWatermark("arrival_ts", "0 seconds")
    flushed = inactivity_flush_stream(stream, "key", "arrival_ts", "seq", "value", 3)
    run_parquet_stream(flushed, f"{run}/out", f"{run}/checkpoint")
    got = read_parquet(spark, f"{run}/out", "key string, flush_ts timestamp, text string")
    expected = flush_bursts(frame.where(F.col("seq") <= 5), "arrival_ts", 3)
    assert rows(got.collect()) == rows(expected.collect())


def test_dictionary_copies_split_over_batches_are_emitted_once(spark):
    run = tempfile.mkdtemp(prefix="split-feed-test-")
    source = os.path.join(run, "incoming")
    for version, names in enumerate([("x", "y"), ("x", "y"), ("x", "z")], start=1):
        for line_no, name in enumerate(names):
            spark.createDataFrame([(version, None, line_no, f"C{line_no}\t{name}")],
                                  "version bigint, snap_ts timestamp, line_no bigint, line string").coalesce(1).write.mode(
                "append").parquet(os.path.join(source, "dict_snapshots.parquet"))
    run_resumable_feed(spark, source, f"{run}/feed", f"{run}/state", f"{run}/checkpoint", max_files_per_trigger=1)
    got = read_feed(spark, f"{run}/feed", f"{run}/state").collect()
    assert sorted((r["version"], r["line_no"]) for r in got) == [(1, 0), (1, 1), (3, 0), (3, 1)]


def test_late_row_of_the_inactivity_stream_is_flushed_at_once(spark):
    import datetime

    from sluice.sinks.files import read_parquet, run_parquet_stream
    from sluice.sources.tables import stream_table
    from sluice.streaming.state import inactivity_flush_stream

    run = tempfile.mkdtemp(prefix="late-test-")
    base = datetime.datetime(2026, 5, 4, tzinfo=datetime.timezone.utc)
    incoming = os.path.join(run, "incoming")
    for seq, (key, second) in enumerate([("a", 30), ("late", 3), ("c", 60)]):
        moment = base + datetime.timedelta(seconds=second)
        spark.createDataFrame(
            [(seq, "left", key, f"v{seq}", moment, moment)],
            "seq bigint, side string, key string, value string, ts timestamp, arrival_ts timestamp",
        ).coalesce(1).write.mode("append").parquet(os.path.join(incoming, "pair_streams.parquet"))
    stream = stream_table(spark, incoming, "pair_streams", max_files_per_trigger=1).withWatermark("arrival_ts", "0 seconds")
    run_parquet_stream(inactivity_flush_stream(stream, "key", "arrival_ts", "seq", "value", 3), f"{run}/out", f"{run}/checkpoint")
    got = read_parquet(spark, f"{run}/out", "key string, flush_ts timestamp, text string").collect()
    assert sorted((r["key"], r["text"]) for r in got) == [("a", "v0"), ("late", "v1")]


def test_enrichment_stream_matches_batch_lookup(spark):
    from sluice.plans import dictionary
    from sluice.streaming.enrichment import read_enriched, run_enrichment_stream, write_history

    folder = os.path.join(data_root(), "sf0.001")
    run = tempfile.mkdtemp(prefix="enrich-test-")
    write_history(spark.read.parquet(os.path.join(folder, "dict_snapshots.parquet")), f"{run}/history")
    for incoming in _land_in_two_parts(spark, "code_events", folder, run):
        run_enrichment_stream(spark, incoming, f"{run}/history", f"{run}/out", f"{run}/checkpoint")
    got = read_enriched(spark, f"{run}/out")
    assert rows(got.collect()) == rows(dictionary.lookup_asof(spark, folder).collect())


def test_service_outputs_stream_routes_and_rejects(spark):
    from sluice.plans import service

    folder = os.path.join(data_root(), "sf0.001")
    run = tempfile.mkdtemp(prefix="service-test-")
    for incoming in _land_in_two_parts(spark, "service_log", folder, run):
        service.land_service_outputs(spark, incoming, f"{run}/outputs", f"{run}/checkpoint")
    lines = spark.read.parquet(os.path.join(folder, "service_log.parquet"))
    items = service.read_service_items(spark, f"{run}/outputs")
    assert rows(items.collect()) == rows(service.service_items(lines).collect())
    rejects = service.read_service_rejects(spark, f"{run}/outputs")
    assert rows(rejects.collect()) == rows(service.service_rejects(lines).collect())


def test_count_trigger_streams_resume_with_state(spark):
    from sluice.plans import ticks
    from sluice.sinks.files import read_parquet, run_parquet_stream
    from sluice.sources.tables import stream_table
    from sluice.streaming.state import count_trigger_stream

    folder = os.path.join(data_root(), "sf0.001")
    run = tempfile.mkdtemp(prefix="trigger-test-")
    for incoming in _land_in_two_parts(spark, "metric_ticks", folder, run):
        stream = stream_table(spark, incoming, "metric_ticks")
        for name, divisor in [("plain", None), ("evict", 5)]:
            triggered = count_trigger_stream(stream, "key", ["seq"], "n", "ts", every=5, evict_divisor=divisor)
            run_parquet_stream(triggered, f"{run}/{name}", f"{run}/checkpoint-{name}")
    schema = "key string, row_count bigint, sum_n bigint, last_ts timestamp"
    plain = read_parquet(spark, f"{run}/plain", schema).select("key", "row_count", "sum_n")
    evicted = read_parquet(spark, f"{run}/evict", schema)
    assert rows(plain.collect()) == rows(ticks.count_trigger(spark, folder).collect())
    assert rows(evicted.collect()) == rows(ticks.count_trigger_evict(spark, folder).collect())


def test_window_sums_stream_drops_rows_after_their_window_closed(spark):
    import datetime

    from sluice.plans.ticks import window_sums_stream
    from sluice.sinks.files import read_parquet, run_parquet_stream
    from sluice.sources.tables import stream_table

    run = tempfile.mkdtemp(prefix="watermark-test-")
    incoming = os.path.join(run, "incoming")
    os.makedirs(incoming)
    base = datetime.datetime(2026, 5, 4, tzinfo=datetime.timezone.utc)
    batches = [[(1, 1), (2, 2)], [(3, 30)], [(4, 3)], [(5, 4)], [(6, 60)]]
    for part, batch in enumerate(batches):
        frame = spark.createDataFrame(
            [(seq, "k", seq, base + datetime.timedelta(seconds=s), base, False, None) for seq, s in batch],
            "seq bigint, key string, n bigint, ts timestamp, arrival_ts timestamp, marker boolean, mark timestamp")
        stage = os.path.join(run, f"stage{part}")
        frame.coalesce(1).write.parquet(stage)
        for name in os.listdir(stage):
            if name.endswith(".parquet"):
                os.renames(os.path.join(stage, name), os.path.join(incoming, "metric_ticks.parquet", f"{part}.parquet"))
    stream = stream_table(spark, incoming, "metric_ticks", max_files_per_trigger=1)
    run_parquet_stream(window_sums_stream(stream, "10 seconds"), f"{run}/out", f"{run}/checkpoint")
    got = read_parquet(spark, f"{run}/out", "key string, window_start timestamp, window_end timestamp, sum_n bigint")
    sums = sorted((r["window_start"].timestamp() - base.timestamp(), r["sum_n"]) for r in got.collect())
    # The row at 3 s is still accepted (the late filter uses the watermark of the
    # batch before), the row at 4 s is dropped, and the 60 s window never closes.
    assert sums == [(0.0, 1 + 2 + 4), (30.0, 3)]
