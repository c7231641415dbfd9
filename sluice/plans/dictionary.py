"""Code-dictionary jobs: change feed, snapshots, as-of enrichment and probe counts.

Probes (``code_events``) carry a bare code and arrive at ``arrival_ts``; the
dictionary arrives as successive file copies (``dict_snapshots``).  Every
lookup variant returns the same rows (see ``sluice.operators.enrich``); they
differ only in how the work is placed on the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import first_word, split_fields, strip_one_cr
from sluice.operators import enrich as E
from sluice.operators.ordered import running
from sluice.session import new_run_dir
from sluice.sinks.files import materialize, read_parquet, write_parquet
from sluice.sources import dictionary as D
from sluice.sources.tables import read_table

SIDE_MARKER = "中国"
TTL_SECONDS = 100
SALT_FANOUT = 6


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "code_events").select("seq", "arrival_ts", F.col("record").alias("code"))


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return D.change_feed(read_table(spark, folder, "dict_snapshots"))


def dictionary_history(spark: SparkSession, folder: str) -> DataFrame:
    """Name intervals per code from the emitted dictionary versions."""
    return E.history(D.snapshot_maps(_feed(spark, folder)))


def dict_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per code and longest period with an unchanged name; the current one has no end.

    Of several copies read at one instant only the last counts, so no period is empty, and a
    name that such a copy left unchanged goes on.
    """
    maps = D.snapshot_maps(_feed(spark, folder))
    last = maps.groupBy("code", "snap_ts").agg(F.max("version").alias("version"), F.max_by("name", "version").alias("name"))
    return E.history(last).select("code", "name", "valid_from", "valid_to")


def dict_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the first copy and of each copy whose content changed."""
    return _feed(spark, folder)


def dict_feed_resume(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed computed by a restartable stream over the dictionary copies."""
    from sluice.streaming.dictionary_feed import read_feed, run_resumable_feed

    run = new_run_dir(spark, "dict_feed_resume")
    run_resumable_feed(spark, folder, f"{run}/feed", f"{run}/state", f"{run}/checkpoint")
    return read_feed(spark, f"{run}/feed", f"{run}/state")


def dict_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per changed copy, each code with the name of its last line."""
    return D.snapshot_maps(_feed(spark, folder))


def delimited_project(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``code``/``name`` of every tab-separated dictionary line, all copies."""
    lines = read_table(spark, folder, "dict_snapshots").select("version", "line_no", "line")
    return D.parse_entries(lines.dropDuplicates(["version", "line_no"])).select("version", "line_no", "code", "name")


def first_word_query(spark: SparkSession, folder: str) -> DataFrame:
    """The first space-delimited word of each dictionary name."""
    rows = delimited_project(spark, folder)
    return rows.select("version", "line_no", "name", first_word(F.col("name")).alias("first_word"))


def _asof(spark: SparkSession, folder: str) -> DataFrame:
    history = materialize(dictionary_history(spark, folder), "dictionary-history")
    return E.lookup_by_size(_events(spark, folder), history, "code", "arrival_ts")


def lookup_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each probe with the dictionary name current at its arrival, or ``no match``."""
    return _asof(spark, folder).select("seq", "code", "name")


def lookup_default(spark: SparkSession, folder: str) -> DataFrame:
    """Left lookup of each probe with a default for misses; the answer of ``lookup_asof``."""
    return _asof(spark, folder).select("seq", "code", "name")


def lookup_struct_key(spark: SparkSession, folder: str) -> DataFrame:
    """As-of lookup keyed by the whole event record, returned as ``key``."""
    events = read_table(spark, folder, "code_events").select(
        "seq", "arrival_ts", F.struct(F.col("record")).alias("key_record")
    )
    intervals = dictionary_history(spark, folder).withColumn("code", F.struct(F.col("code").alias("record")))
    named = E.lookup_asof(events, intervals, "key_record", "arrival_ts")
    return named.select("seq", F.col("key_record.record").alias("key"), "name")


def lookup_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """As-of lookup as a stream of probes, with the dictionary history kept beside the checkpoint.

    Each micro-batch reads the stored history, which Spark copies to every task while it is small.
    """
    from sluice.streaming.enrichment import read_enriched, run_enrichment_stream, write_history

    run = new_run_dir(spark, "lookup_broadcast")
    write_history(read_table(spark, folder, "dict_snapshots"), f"{run}/history")
    run_enrichment_stream(spark, folder, f"{run}/history", f"{run}/named", f"{run}/checkpoint")
    return read_enriched(spark, f"{run}/named")


def lookup_broadcast_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Broadcast lookup after partitioning probes by code (hot codes spread over salts)."""
    events = _events(spark, folder)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = events.repartition(parts, "code", E.salt_of("seq", SALT_FANOUT))
    named = E.lookup_asof(keyed, dictionary_history(spark, folder), "code", "arrival_ts")
    return named.select("seq", "code", "name")


def lookup_ttl(spark: SparkSession, folder: str) -> DataFrame:
    """As-of lookup where a name expires 100 seconds after it was last written."""
    maps = D.snapshot_maps(_feed(spark, folder))
    named = E.lookup_ttl(_events(spark, folder), maps, "code", "arrival_ts", TTL_SECONDS)
    return named.select("seq", "code", "name")


def lookup_stream_state(spark: SparkSession, folder: str) -> DataFrame:
    """Probes of two topics answered as a stream, with each code's dictionary history in keyed state."""
    from sluice.streaming.lookups import answer_probes, read_answers

    run = new_run_dir(spark, "lookup_stream_state")
    answer_probes(spark, folder, run)
    return read_answers(spark, run).select("source", "seq", "code", "name")


def lookup_stream_ttl(spark: SparkSession, folder: str) -> DataFrame:
    """As ``lookup_stream_state``, but names expire 100 seconds after their last write and leave the state."""
    from sluice.streaming.lookups import answer_probes, read_answers

    run = new_run_dir(spark, "lookup_stream_ttl")
    answer_probes(spark, folder, run, ttl_seconds=TTL_SECONDS)
    return read_answers(spark, run).select("source", "seq", "code", "name")


def country_traffic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Probes per hour and first word of their name, from a dictionary that grows while the stream runs."""
    from sluice.streaming.counts import read_traffic, run_traffic_stream

    run = new_run_dir(spark, "country_traffic_stream")
    run_traffic_stream(spark, folder, run)
    return read_traffic(spark, run)


def lookup_copartitioned(spark: SparkSession, folder: str) -> DataFrame:
    """As-of lookup with probes and dictionary placed by the ``contains CN`` rule."""
    named = E.lookup_copartitioned(
        _events(spark, folder), dictionary_history(spark, folder), "code", "arrival_ts", "seq",
        rule=E.contains_cn, groups=2, spread=SALT_FANOUT,
    )
    return named.select("seq", "code", "name")


def lookup_salted(spark: SparkSession, folder: str) -> DataFrame:
    """Skew-resistant as-of lookup: six salts for probes, six copies of the dictionary."""
    named = E.lookup_salted(_events(spark, folder), dictionary_history(spark, folder), "code", "arrival_ts",
                            "seq", fanout=SALT_FANOUT)
    return named.select("seq", "code", "name")


def labelled(named: DataFrame) -> DataFrame:
    """Probes with ``label``, the first word of their name (``no`` for misses)."""
    return named.withColumn("label", first_word(F.col("name")))


def country_lookup_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of probes per first word of the name they were enriched with."""
    return labelled(_asof(spark, folder)).groupBy("label").agg(F.count(F.lit(1)).alias("count"))


def running_total_first_label(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the label of the earliest probe and the total number of probes."""
    return labelled(_asof(spark, folder)).agg(
        F.min_by("label", "seq").alias("label"), F.count(F.lit(1)).alias("total")
    )


def country_marker_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every enriched probe to the main output and the marked ones to a side output.

    The side output is derived from the written main table, so the lookup runs once.
    Returns the side output read back.
    """
    run = new_run_dir(spark, "country_marker_side_output")
    write_parquet(_asof(spark, folder).select("seq", "code", "name"), f"{run}/main")
    main = read_parquet(spark, f"{run}/main", "seq bigint, code string, name string")
    write_parquet(main.where(F.col("name").contains(SIDE_MARKER)), f"{run}/side")
    return read_parquet(spark, f"{run}/side", "seq bigint, code string, name string")


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of the dictionary feed lines and the probe records."""
    feed = _feed(spark, folder).select(F.lit("dict").alias("origin"), "line")
    events = read_table(spark, folder, "code_events").select(F.lit("events").alias("origin"), F.col("record").alias("line"))
    return feed.unionByName(events)


def union_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One merged line stream: tab lines update the dictionary, all others are answered.

    Lines are ordered by (time, dictionary first, version or seq, line_no); a
    probe takes the latest strictly earlier update of its exact text.  Updates
    may come from either input, so the lookup is a running "latest update" per
    code over the merged lines, which the bucketed scan splits by time even when
    one code is hot.
    """
    feed = _feed(spark, folder).select(
        F.lit("dict").alias("origin"), F.lit(None).cast("bigint").alias("seq"), "version", "line_no",
        strip_one_cr(F.col("line")).alias("line"),
        F.col("snap_ts").alias("_t"), F.lit(0).alias("_o"), F.col("version").alias("_a"), F.col("line_no").alias("_b"),
    )
    events = read_table(spark, folder, "code_events").select(
        F.lit("events").alias("origin"), "seq", F.lit(None).cast("bigint").alias("version"),
        F.lit(None).cast("bigint").alias("line_no"), F.col("record").alias("line"),
        F.col("arrival_ts").alias("_t"), F.lit(1).alias("_o"), F.col("seq").alias("_a"), F.lit(0).cast("bigint").alias("_b"),
    )
    merged = feed.unionByName(events).withColumn("_fields", split_fields(F.col("line"), "\t"))
    is_update = F.coalesce(F.size("_fields") >= 2, F.lit(False))
    keyed = merged.select(
        "*", is_update.alias("_update"),
        F.when(is_update, F.get("_fields", 0)).otherwise(F.col("line")).alias("_k"),
    )
    latest = F.when(
        F.col("_update"),
        F.struct(F.col("_t"), F.col("_o"), F.col("_a"), F.col("_b"), F.get("_fields", 1).alias("name")),
    )
    answered = running(keyed, order=["_t", "_o", "_a", "_b"], keys=["_k"],
                       aggs={"_latest": ("max", latest)}, inclusive=False)
    return answered.where(~F.col("_update")).select(
        "origin", "seq", "version", "line_no", "line",
        F.coalesce(F.col("_latest.name"), F.lit(E.NO_MATCH)).alias("name"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.  The
# change feed compares whole version texts here, unlike the distributed join.
CHANGE_FEED_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (version, line_no) version, snap_ts, line_no, line FROM dict_snapshots),
texts AS (
  SELECT version, string_agg(line_no::VARCHAR || chr(1) || line, chr(2) ORDER BY line_no) AS content
  FROM lines GROUP BY version
), emitted AS (
  SELECT version FROM (
    SELECT version, content, lag(content) OVER (ORDER BY version) AS prev,
           row_number() OVER (ORDER BY version) AS rn FROM texts)
  WHERE rn = 1 OR content IS DISTINCT FROM prev
), feed AS (
  SELECT l.* FROM lines l JOIN emitted e USING (version)
), entries AS (
  SELECT version, snap_ts, line_no, line, f[1] AS code, f[2] AS name FROM (
    SELECT *, CASE WHEN l2 = '' THEN [''] WHEN rtrim(l2, chr(9)) = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(l2, chr(9)), chr(9)) END AS f
    FROM (SELECT *, regexp_replace(line, '\r$', '') AS l2 FROM feed))
  WHERE len(f) >= 2
), maps AS (
  SELECT version, any_value(snap_ts) AS snap_ts, code, arg_max(name, line_no) AS name
  FROM entries GROUP BY version, code
), named AS (
  SELECT e.seq, e.record AS code, e.arrival_ts, m.name, m.snap_ts
  FROM code_events e ASOF LEFT JOIN maps m ON e.record = m.code AND e.arrival_ts >= m.snap_ts
)
"""

DICT_CHANGE_FEED_SQL = CHANGE_FEED_SQL + "SELECT version, snap_ts, line_no, line FROM feed"

DICT_SNAPSHOT_SQL = CHANGE_FEED_SQL + "SELECT version, snap_ts, code, name FROM maps"

LOOKUP_ASOF_SQL = CHANGE_FEED_SQL + "SELECT seq, code, coalesce(name, 'no match') AS name FROM named"

LOOKUP_STRUCT_KEY_SQL = CHANGE_FEED_SQL + "SELECT seq, code AS key, coalesce(name, 'no match') AS name FROM named"

LOOKUP_TTL_SQL = CHANGE_FEED_SQL + """
SELECT seq, code, CASE WHEN name IS NOT NULL AND arrival_ts < snap_ts + INTERVAL 100 SECOND
                       THEN name ELSE 'no match' END AS name
FROM named
"""

COUNTRY_LOOKUP_COUNT_SQL = CHANGE_FEED_SQL + """
SELECT split_part(coalesce(name, 'no match'), ' ', 1) AS label, count(*) AS count FROM named GROUP BY 1
"""

RUNNING_TOTAL_FIRST_LABEL_SQL = CHANGE_FEED_SQL + """
SELECT arg_min(split_part(coalesce(name, 'no match'), ' ', 1), seq) AS label, count(*) AS total FROM named
"""

COUNTRY_MARKER_SIDE_OUTPUT_SQL = CHANGE_FEED_SQL + """
SELECT seq, code, name FROM named WHERE contains(name, '中国')
"""

UNION_ALL_SQL = CHANGE_FEED_SQL + """
SELECT 'dict' AS origin, line FROM feed UNION ALL SELECT 'events', record FROM code_events
"""

DELIMITED_PROJECT_SQL = r"""
SELECT version, line_no, f[1] AS code, f[2] AS name FROM (
  SELECT *, CASE WHEN l2 = '' THEN [''] WHEN rtrim(l2, chr(9)) = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(l2, chr(9)), chr(9)) END AS f
  FROM (SELECT DISTINCT ON (version, line_no) version, line_no, regexp_replace(line, '\r$', '') AS l2
        FROM dict_snapshots))
WHERE len(f) >= 2
"""

FIRST_WORD_SQL = f"""
SELECT version, line_no, name, split_part(name, ' ', 1) AS first_word FROM ({DELIMITED_PROJECT_SQL})
"""

UNION_LOOKUP_SQL = CHANGE_FEED_SQL + r"""
, merged AS (
  SELECT 'dict' AS origin, NULL::BIGINT AS seq, version, line_no, regexp_replace(line, '\r$', '') AS line,
         snap_ts AS t, 0 AS o, version AS a, line_no AS b FROM feed
  UNION ALL
  SELECT 'events', seq, NULL, NULL, record, arrival_ts, 1, seq, 0 FROM code_events
), classified AS (
  SELECT *, CASE WHEN line IS NULL OR line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f FROM merged
), keyed AS (
  SELECT *, len(f) >= 2 AS is_update, CASE WHEN len(f) >= 2 THEN f[1] ELSE line END AS k FROM classified
)
SELECT origin, seq, version, line_no, line,
  coalesce(last_value(CASE WHEN is_update THEN f[2] END IGNORE NULLS) OVER (
    PARTITION BY k ORDER BY t, o, a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'no match') AS name
FROM keyed
QUALIFY NOT is_update
"""
