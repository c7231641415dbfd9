"""Client peaks, visitor identities and hot pages on small rows, against plain Python."""

import random
import tempfile
from collections import defaultdict

from conftest import duck, rows
from pyspark.sql import functions as F

from sluice.operators.components import components
from sluice.plans import visitors
from sluice.sources.tables import SCHEMAS
from sluice.streaming import pages
from test_stream_state import forget_last_commit, land


def test_peaks_over_slot_edges(spark):
    rng = random.Random(5)
    times = [(ip, rng.randrange(-4000, 4000)) for ip in (0, 1, 1, 1, 2**40) for _ in range(150)] + [(7, 0)] * 9
    found = visitors.request_peaks(spark.createDataFrame(times, "ip bigint, time bigint"), span_ms=60, slot_ms=100)
    expected = []
    for ip in {ip for ip, _ in times}:
        own = sorted(t for i, t in times if i == ip)
        peak, back = max((sum(t <= u < t + 60 for u in own), -t) for t in own)
        expected.append((ip, len(own), peak, -back))
    assert rows(found.collect()) == rows(expected)


def test_visitors_are_chains_of_ids(spark):
    # Made-up ids; a chain of 40 logins, a login of 50 users, and ids that only look alike.
    pairs = [(f"u{i // 2:02}", f"l{(i + 1) // 2:02}") for i in range(80)] + [(f"many{i}", "shared") for i in range(50)]
    pairs += [("ann", "-"), ("-", "ann"), ("Ann", ""), ("a:b", "a:b "), ("-", "-"), (None, "alone"), ("u03", "l03")]
    random.Random(1).shuffle(pairs)
    group = {}
    for pair in pairs:
        ids = [f"{kind}:{v}" for kind, v in zip(("user", "login"), pair) if v not in (None, "-", "")]
        merged = set(ids).union(*(group.get(i, ()) for i in ids))
        group.update(dict.fromkeys(merged, merged))
    carried = defaultdict(int)
    for user, login in pairs:
        carried[f"user:{user}"] += 1
        carried[f"login:{login}"] += 1
    found = visitors.identities(spark.createDataFrame(pairs, "userId string, loginName string")).collect()
    assert {(f"{r.kind}:{r.id}", r.visitor, r.requests) for r in found} == {(i, min(g), carried[i]) for i, g in group.items()}
    assert len(found) == len(group)


def test_components_without_links(spark):
    links = spark.createDataFrame([(1, 1), (2, None)], "a bigint, b bigint")
    assert components(links.where("a < 0"), "a", "b").count() == 0
    assert components(links, "a", "b").count() == 0


def access_line(page, time):
    return f"1.2.3.4Q-Q{time}QGET {page} HTTP/1.1Q200Q5Q-Q-QagentQ-QuserQlogin"


def test_hot_pages_with_late_records_and_a_repeated_batch(spark):
    """Lists after three batches, one of them added twice, are those of all records at once."""
    rng = random.Random(3)
    # Made-up requests around midnight, with ties, empty pages and lines that don't parse.
    raw = []
    for seq in range(900):
        day, hour = rng.choice([("04", "23"), ("05", "00"), ("05", "01"), ("09", "12")])
        time = f"{day}/May/2026:{hour}:{rng.randrange(60):02}:{rng.randrange(60):02} +0000"
        page = rng.choice(["?a=1", "/é?x=1", "/A", "/a?b=2", *(f"/{i}" for i in range(15))])
        line = access_line(page, time) if seq % 50 else "broken"
        raw.append((seq, rng.choice(["access_shop", "access_sns"]), line))
    lines = spark.createDataFrame(raw, "seq bigint, topic string, line string")
    lines = lines.select("seq", "topic", F.lit("2026-05-05").cast("timestamp").alias("arrival_ts"), "line").to(
        spark.createDataFrame([], SCHEMAS["access_log"]).schema
    )
    run, whole = tempfile.mkdtemp(prefix="pages-test-"), tempfile.mkdtemp(prefix="pages-test-")
    for turn in range(3):
        land(lines.where(F.col("seq") % 3 == turn), run, "access_log")
        pages.keep_hot_pages(spark, run, f"{run}/tables", f"{run}/checkpoint")
        if turn == 1:  # this batch is added a second time
            forget_last_commit(f"{run}/checkpoint")
    lines.coalesce(1).write.parquet(f"{whole}/all")
    con = duck(whole)
    con.sql(f"CREATE VIEW access_log AS SELECT * FROM read_parquet('{whole}/all/*.parquet')")
    found = rows(pages.read_hot_pages(spark, f"{run}/tables").collect())
    assert found == rows(con.sql(pages.HOT_PAGES_SQL).fetchall()) and found
