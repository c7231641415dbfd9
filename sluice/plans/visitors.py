"""Who visits the sites: the busiest minute of every client, and ids that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.components import components
from sluice.plans.access import ACCESS_PARSE_SQL, access_records, clean_records
from sluice.sinks.files import materialize
from sluice.sources.tables import read_table

PEAK_SPAN_MS = 60 * 1000
#: Time that one task's window covers at once, for one client.
SLOT_MS = 60 * 60 * 1000


def request_peaks(records: DataFrame, span_ms: int = PEAK_SPAN_MS, slot_ms: int = SLOT_MS) -> DataFrame:
    """Per ``ip``, all its requests and the most that fall within ``span_ms`` from one of them on.

    Requests of one moment are counted together first.  A client's moments are cut into
    slots, so that a crawler is spread over many tasks; those that begin a slot are also
    given to the one before, whose last spans reach them.  ``slot_ms`` is ``span_ms`` or more.
    """
    moments = records.groupBy("ip", "time").agg(F.count("*").alias("n"))
    into = F.pmod("time", F.lit(slot_ms))
    own = F.col("time") - into
    slots = F.when(into < span_ms, F.array(own, own - slot_ms)).otherwise(F.array(own))
    placed = moments.select("*", own.alias("own"), F.explode(slots).alias("slot"))
    ahead = Window.partitionBy("ip", "slot").orderBy("time").rangeBetween(0, span_ms - 1)
    spans = placed.select("*", F.sum("n").over(ahead).alias("reached")).where("slot = own")
    peak = F.max(F.struct("reached", (-F.col("time")).alias("back")))
    found = spans.groupBy("ip").agg(F.sum("n").alias("requests"), peak.alias("peak"))
    return found.select("ip", "requests", F.col("peak.reached").alias("peak_requests"), (-F.col("peak.back")).alias("peak_start"))


def client_request_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest minute of every client address; repeated deliveries of a line count once."""
    delivered = read_table(spark, folder, "access_log").groupBy("topic", "line").agg(F.min("seq").alias("seq"))
    return request_peaks(clean_records(delivered))


def identities(records: DataFrame) -> DataFrame:
    """Every user id and login with its ``visitor`` and the number of records that carry it.

    Ids that stand in one record belong to one visitor, and so do ids that a chain of such
    records links.  ``visitor`` is the smallest of these, written as ``kind:id``.  Missing
    ids (null, ``-`` or empty) link nothing.
    """

    def name(kind: str, column: str):
        return F.when(~F.col(column).isin("-", ""), F.concat(F.lit(f"{kind}:"), column)).alias(kind)

    pairs = records.groupBy(name("user", "userId"), name("login", "loginName")).agg(F.count("*").alias("requests"))
    pairs = materialize(pairs, "visitor-pairs")
    ids = pairs.select(F.explode(F.array_compact(F.array("user", "login"))).alias("id"), "requests")
    ids = ids.groupBy("id").agg(F.sum("requests").alias("requests"))
    linked = components(pairs.where("user is not null and login is not null"), "user", "login")
    return ids.join(linked, "id", "left").select(
        F.substring_index("id", ":", 1).alias("kind"),
        F.expr("substring(id, instr(id, ':') + 1)").alias("id"),
        F.coalesce("component", "id").alias("visitor"),
        "requests",
    )


def visitor_identities(spark: SparkSession, folder: str) -> DataFrame:
    """User ids and logins of both sites, tied together where they belong to one visitor."""
    return identities(access_records(spark, folder))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
CLIENT_REQUEST_PEAKS_SQL = ACCESS_PARSE_SQL + """
, delivered AS (
  SELECT ip, time FROM access WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY topic, line ORDER BY seq) = 1
), counted AS (
  SELECT ip, time, count(*) OVER (PARTITION BY ip ORDER BY time RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS reached
  FROM delivered
)
SELECT ip, count(*) AS requests, max(reached) AS peak_requests, arg_min(time, (-reached, time)) AS peak_start
FROM counted GROUP BY ip
"""
