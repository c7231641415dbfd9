"""The code dictionary as a change feed of file copies.

Each copy of the dictionary file is a ``version`` read at ``snap_ts``; its content
is its lines in ``line_no`` order.  The change feed emits the first version and
every version whose content differs from the version just before it, so
identical re-reads of the file emit nothing.  The comparison is exact: the lines
of each version are full-outer-joined by ``line_no`` with those of the previous
version, which needs no per-version collection of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import split_fields, strip_one_cr

LINE_COLUMNS = ["version", "snap_ts", "line_no", "line"]


def distinct_lines(snapshots: DataFrame) -> DataFrame:
    """One row per (version, line_no); repeated rows of a line are copies."""
    return snapshots.select(*LINE_COLUMNS).dropDuplicates(["version", "line_no"])


def previous_versions(lines: DataFrame) -> DataFrame:
    """``version`` with ``prev_version``, the version read just before it (null for the first).

    The window runs over the distinct versions only: one row per file copy,
    which grows with the number of reads of the file, not with the data, so a
    single ordered task is cheaper here than a bucketed scan with its extra jobs.
    """
    versions = lines.select("version").distinct()
    return versions.select(
        "version", F.lag("version").over(Window.orderBy("version")).alias("prev_version")
    )


def changed_versions(lines: DataFrame) -> DataFrame:
    """Versions to emit: the first one and those whose content differs from the previous."""
    previous = previous_versions(lines)
    current = lines.select("version", "line_no", "line")
    before = lines.select(
        F.col("version").alias("prev_version"), "line_no", F.col("line").alias("prev_line")
    ).join(previous.where(F.col("prev_version").isNotNull()), "prev_version").select(
        "version", "line_no", "prev_line"
    )
    differing = (
        current.join(before, ["version", "line_no"], "full_outer")
        .where(~F.col("line").eqNullSafe(F.col("prev_line")))
        .select("version")
    )
    first = previous.where(F.col("prev_version").isNull()).select("version")
    return differing.union(first).distinct()


def change_feed(snapshots: DataFrame) -> DataFrame:
    """Every line of every emitted version, unchanged."""
    lines = distinct_lines(snapshots)
    return lines.join(changed_versions(lines), "version", "left_semi").select(*LINE_COLUMNS)


def parse_entries(lines: DataFrame) -> DataFrame:
    """``code``/``name`` of ``CODE<TAB>NAME`` lines: one trailing CR removed, trailing empty
    fields dropped, lines with fewer than two fields ignored, fields after the second too."""
    fields = lines.select("*", split_fields(strip_one_cr(F.col("line")), "\t").alias("_fields"))
    return fields.where(F.size("_fields") >= 2).select(
        *lines.columns,
        F.get("_fields", 0).alias("code"),
        F.get("_fields", 1).alias("name"),
    )


def snapshot_maps(feed: DataFrame) -> DataFrame:
    """Per emitted version, each code with the name of its last line (by ``line_no``)."""
    entries = parse_entries(feed)
    return entries.groupBy("version", "code").agg(
        F.first("snap_ts").alias("snap_ts"),
        F.max_by("name", "line_no").alias("name"),
    ).select("version", "snap_ts", "code", "name")


def content_digest(lines: DataFrame) -> DataFrame:
    """An order-sensitive digest of each version's content, computed by aggregation.

    Each line hashes together with its position, and the sums of two independent
    64-bit hashes plus the line count form the digest; no version is collected.
    """
    return lines.groupBy("version").agg(
        F.first("snap_ts").alias("snap_ts"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).cast("string").alias("h1"),
        F.sum(F.hash("line_no", "line").cast("bigint")).alias("h2"),
    )
