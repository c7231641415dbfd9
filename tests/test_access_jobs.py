"""Jobs over the whole access log against plain Python over the same rows."""

import os
import tempfile
from collections import Counter, defaultdict

import pytest
from conftest import data_root, norm, rows
from pyspark.sql import functions as F

from sluice.plans import access
from sluice.streaming import once
from test_stream_state import forget_last_commit, land


@pytest.fixture(scope="module")
def lines(spark):
    """The odd rows, with some lines delivered again hours later."""
    raw = spark.read.parquet(os.path.join(data_root(), "odd", "access_log.parquet"))
    again = raw.where(F.pmod(F.xxhash64("line"), F.lit(7)) == 0).select(
        (F.col("seq") + 1).alias("seq"), "topic", (F.col("arrival_ts") + F.expr("interval 5 hours")).alias("arrival_ts"), "line"
    )
    return raw.unionByName(again.join(raw.select("seq"), "seq", "left_anti")).cache()


def first_deliveries(lines):
    first = {}
    for r in lines.collect():
        key = (r.topic, r.line)
        if r.line is not None and (key not in first or r.seq < first[key].seq):
            first[key] = r
    return first


def test_messages_land_once_over_batches_and_runs(spark, lines):
    run = tempfile.mkdtemp(prefix="once-test-")
    for turn in range(3):
        land(lines.where(F.pmod(F.xxhash64("seq"), F.lit(3)) == turn), run, "access_log")
        once.land_once(spark, run, f"{run}/warehouse", f"{run}/checkpoint", max_files_per_trigger=1)
        if turn == 1:  # this batch is merged a second time
            forget_last_commit(f"{run}/checkpoint")
    landed = rows(once.read_landed(spark, f"{run}/warehouse").collect())
    clean = {r.seq: r for r in access.parse_access(lines).where("reason is null").collect()}
    deliveries = Counter((r.topic, r.line) for r in clean.values())
    first = first_deliveries(lines)
    expected = {first[key].seq: n for key, n in deliveries.items()}
    found = once.read_landed(spark, f"{run}/warehouse").collect()
    assert {r.seq: r.deliveries for r in found} == expected and len(found) == len(expected)
    assert max(expected.values()) > 1 and sum(expected.values()) == len(clean)
    for r in found:
        assert [norm(r[c]) for c in access.RECORD_COLUMNS] == [norm(clean[r.seq][c]) for c in access.RECORD_COLUMNS]
    once.land_once(spark, run, f"{run}/warehouse", f"{run}/checkpoint")
    assert rows(once.read_landed(spark, f"{run}/warehouse").collect()) == landed


def test_audit_accounts_for_every_line(spark, lines):
    first = first_deliveries(lines)
    parsed = {r.seq: r for r in access.parse_access(lines).collect()}
    expected = defaultdict(Counter)
    for r in lines.collect():
        moment = norm(r.arrival_ts)
        hour = moment - moment % 3_600_000_000
        counts, result = expected[r.topic, hour], parsed[r.seq]
        counts["lines"] += 1
        counts[result.reason or "accepted"] += 1
        counts["redelivered"] += r.line is not None and first[r.topic, r.line].seq < r.seq
        counts["late"] += result.reason is None and result.time * 1000 < hour
    found = access.load_audit(lines).collect()
    columns = ["lines", "accepted", *access.REJECT_REASONS, "redelivered", "late"]
    assert {(r.topic, norm(r.hour_start)): [r[c] for c in columns] for r in found} == {
        key: [counts[c] for c in columns] for key, counts in expected.items()
    }


def test_moves_are_records_less_sessions(spark, lines):
    first = {r.seq for r in first_deliveries(lines).values()}
    users = defaultdict(list)
    for r in access.clean_records(lines).collect():
        if r.userId != "-" and r.seq in first:
            users[r.userId].append((r.time, r.seq, r.requestURL.split("?")[0]))
    moves, people = Counter(), defaultdict(set)
    for user, requests in users.items():
        requests.sort()
        for one, two in zip(requests, requests[1:]):
            if two[0] - one[0] <= access.SESSION_GAP_MS:
                moves[one[2], two[2]] += 1
                people[one[2], two[2]].add(user)
    found = {(r.from_page, r.to_page): (r.moves, r.users) for r in access.page_moves(lines).collect()}
    assert found == {pair: (n, len(people[pair])) for pair, n in moves.items()} and found
