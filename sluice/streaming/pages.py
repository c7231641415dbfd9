"""The most requested pages of each site in the last hour, kept current on a stream.

Each micro-batch adds its requests to counts per page and five minutes, and then renews the
lists of the windows that these fall into.  Both are tables cut by day whose days are
replaced all at once (``sluice.sinks.versions``), so no state is held in memory, records
that are days late correct old lists, and readers always see whole lists.  A batch that was
stopped in the middle is added again to the counts as they were before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.plans.access import ACCESS_PARSE_SQL, clean_records
from sluice.session import new_run_dir
from sluice.sinks.files import materialize
from sluice.sinks.versions import read_current, replace_partitions
from sluice.sources.tables import parse_tasks, read_table, spread, stream_table

STEP_MS = 5 * 60 * 1000
WINDOW_MS = 60 * 60 * 1000
DAY_MS = 24 * 60 * 60 * 1000
LISTED = 10
COUNT_SCHEMA = "page string, route string, step bigint, requests bigint"
LIST_SCHEMA = "route string, window_start timestamp, window_end timestamp, position int, page string, requests bigint"


def day_of(millis) -> F.Column:
    """The UTC day of a time in milliseconds as ``yyyy-MM-dd``, whatever the session's zone."""
    days = (millis - F.pmod(millis, F.lit(DAY_MS))) / DAY_MS
    return F.date_from_unix_date(days.cast("int")).cast("string")


def page_counts(records: DataFrame) -> DataFrame:
    """Requests of each page per site and five minutes, with the day these are in."""
    page = F.substring_index("requestURL", "?", 1).alias("page")
    step = (F.col("time") - F.pmod("time", F.lit(STEP_MS))).alias("step")
    counts = records.groupBy(page, "route", step).agg(F.count("*").alias("requests"))
    return counts.withColumn("day", day_of(F.col("step")))


def windows_of(counts: DataFrame) -> DataFrame:
    """The counts once for each window that they are in, with the window's ``start`` and day."""
    starts = F.sequence(F.col("step") - (WINDOW_MS - STEP_MS), "step", F.lit(STEP_MS))
    placed = counts.select("route", "page", "requests", F.explode(starts).alias("start"))
    return placed.withColumn("day", day_of(F.col("start")))


def top_pages(windows: DataFrame, listed: int = LISTED) -> DataFrame:
    """The ``listed`` most requested pages of each site and window; ties go by the page's text."""
    total = windows.groupBy("day", "route", "start", "page").agg(F.sum("requests").alias("requests"))
    order = Window.partitionBy("day", "route", "start").orderBy(F.desc("requests"), "page")
    ranked = total.select("*", F.row_number().over(order).alias("position")).where(F.col("position") <= listed)
    return ranked.select(
        "route",
        F.timestamp_millis("start").alias("window_start"),
        F.timestamp_millis(F.col("start") + WINDOW_MS).alias("window_end"),
        "position", "page", "requests", "day",
    )


def keep_hot_pages(spark: SparkSession, folder: str, tables: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, tasks: int | None = None) -> None:
    """Bring the lists up to date with all access lines that have landed in ``folder``; rerun to continue."""

    def renew(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = materialize(page_counts(clean_records(spread(batch, tasks))), "page-counts")
        changed = materialize(windows_of(new).select("day").distinct(), "changed-days")
        if batch_id > 0:
            earlier = read_current(spark, f"{tables}/counts", COUNT_SCHEMA, ["day"], before=batch_id)
            earlier = earlier.join(new.select("day").distinct(), "day", "left_semi")
            both = new.unionByName(earlier).groupBy("page", "route", "step", "day").agg(F.sum("requests").alias("requests"))
            new = materialize(both.select(*new.columns), "merged-page-counts")
        replace_partitions(new, f"{tables}/counts", ["day"], batch_id)

        # The last windows of a day reach into the next one.
        counted = changed.select(F.explode(F.array("day", F.date_add("day", 1).cast("string"))).alias("day")).distinct()
        counts = read_current(spark, f"{tables}/counts", COUNT_SCHEMA, ["day"]).join(counted, "day", "left_semi")
        lists = top_pages(windows_of(counts).join(changed, "day", "left_semi"))
        replace_partitions(materialize(lists, "page-lists"), f"{tables}/lists", ["day"], batch_id)

    query = (
        stream_table(spark, folder, "access_log", max_files_per_trigger)
        .writeStream.foreachBatch(renew)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_hot_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The lists as of the last finished batch."""
    return read_current(spark, f"{tables}/lists", LIST_SCHEMA, ["day"]).drop("day")


def hot_pages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's ten most requested pages in every hour that starts at full five minutes."""
    run = new_run_dir(spark, "hot_pages_stream")
    tasks = parse_tasks(read_table(spark, folder, "access_log"))
    keep_hot_pages(spark, folder, f"{run}/tables", f"{run}/checkpoint", tasks=tasks)
    return read_hot_pages(spark, f"{run}/tables")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
HOT_PAGES_SQL = ACCESS_PARSE_SQL + """
, windows AS (
  SELECT route, split_part(requestURL, '?', 1) AS page, time - time % 300000 - 300000 * unnest(range(12)) AS start
  FROM access WHERE reason IS NULL
), ranked AS (
  SELECT route, start, page, count(*) AS requests,
    row_number() OVER (PARTITION BY route, start ORDER BY count(*) DESC, page) AS position
  FROM windows GROUP BY route, start, page
)
SELECT route, to_timestamp(start / 1000) AS window_start, to_timestamp(start / 1000 + 3600) AS window_end,
  position, page, requests
FROM ranked WHERE position <= 10
"""
