"""Raw access logs: cleaning, quarantine, traffic reports, sessions and landing.

An access line has twelve fields joined by the letter ``Q``: client IP, ``-``,
local time, request line, status, bytes, body or ``-``, referrer, user agent,
``-``, user id and login.  Cleaning turns each valid line into a typed access
record routed to its site; every other line goes to a rejects output with the
first reason that applies.  Parsing is per row, so it needs no shuffle and runs
in a single narrow stage straight from the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.network import ip_to_long
from sluice.functions.requests import add_request_params
from sluice.functions.text import field, map_values, split_fields
from sluice.functions.times import access_log_millis, hour_floor, hour_floor_ts, hour_partitions, LOCAL_ZONE
from sluice.operators.fence import fence
from sluice.operators.ordered import running
from sluice.operators.sessions import sessionize
from sluice.session import new_run_dir
from sluice.sinks.files import materialize, read_parquet, run_parquet_stream
from sluice.sources.tables import parse_tasks, read_table, spread, stream_table

DELIMITER = "Q"
FIELD_COUNT = 12

# Site routes of the access-log topics.
SITE_OF_TOPIC = {"access_shop": "shop", "access_sns": "sns"}
# Warehouse table of each site route.
TABLE_OF_ROUTE = {"shop": "dwd_shop_access_model", "sns": "sns_shop_access_model"}

RECORD_COLUMNS = [
    "ip", "time", "requestType", "requestURL", "status", "refer", "agent",
    "requestAttr", "userId", "loginName",
]
RECORD_SCHEMA = (
    "ip bigint, time bigint, requestType string, requestURL string, status string, "
    "refer string, agent string, requestAttr map<string,string>, userId string, loginName string"
)
WAREHOUSE_SCHEMA = f"{RECORD_SCHEMA}, table_name string, year string, mmdd string, hour string"
WAREHOUSE_COLUMNS = ["table_name", "year", "mmdd", "hour"] + RECORD_COLUMNS


def route_of_topic(topic):
    """``shop`` for ``access_shop``, ``sns`` for ``access_sns``."""
    return map_values(topic, SITE_OF_TOPIC)


def parse_access(lines: DataFrame, delimiter: str = DELIMITER, keep: Sequence[str] = ()) -> DataFrame:
    """Parse every access line; ``reason`` is null for clean lines.

    Keeps ``seq``, ``topic``, ``line`` and the columns in ``keep`` and adds ``route``, the record columns
    and ``reason``: ``field_count``, ``bad_ip``, ``bad_time``, ``bad_request`` or
    ``bad_param``, the first that applies.
    """
    fields = lines.select(
        "seq", "topic", "line", *keep, split_fields(F.col("line"), delimiter).alias("_f")
    )
    f = F.col("_f")
    parsed = fields.select(
        "seq", "topic", "line", *keep,
        (F.col("line").isNull() | (F.size(f) != FIELD_COUNT)).alias("_bad_arity"),
        ip_to_long(field(f, 1)).alias("ip"),
        access_log_millis(field(f, 3)).alias("time"),
        split_fields(field(f, 4), " ").alias("_request"),
        field(f, 5).alias("status"),
        field(f, 7).alias("_body"),
        field(f, 8).alias("refer"),
        field(f, 9).alias("agent"),
        field(f, 11).alias("userId"),
        field(f, 12).alias("loginName"),
    )
    request = F.col("_request")
    parsed = parsed.withColumns({
        "requestType": F.when(F.size(request) >= 2, F.get(request, 0)),
        "requestURL": F.when(F.size(request) >= 2, F.get(request, 1)),
    })
    parsed = add_request_params(parsed, "requestURL", "_body", "_params", "_bad_param")
    reason = (
        F.when(F.col("_bad_arity"), "field_count")
        .when(F.col("ip").isNull(), "bad_ip")
        .when(F.col("time").isNull(), "bad_time")
        .when(F.col("requestURL").isNull(), "bad_request")
        .when(F.col("_bad_param"), "bad_param")
    )
    return fence(parsed.select(
        "seq", "topic", "line", *keep,
        route_of_topic(F.col("topic")).alias("route"),
        "ip", "time", "requestType", "requestURL",
        F.when(reason.isNull(), F.col("_params")).alias("requestAttr"),
        "status", "refer", "agent", "userId", "loginName",
        reason.alias("reason"),
    ))


def clean_records(lines: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Typed access records of the lines that parse, routed per site."""
    return (
        parse_access(lines, delimiter)
        .where(F.col("reason").isNull())
        .select("seq", "route", *RECORD_COLUMNS)
    )


def rejected_lines(lines: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Lines that do not parse, with the first reason; the raw line is kept, null included."""
    return (
        parse_access(lines, delimiter)
        .where(F.col("reason").isNotNull())
        .select("seq", "topic", "reason", "line")
    )


def access_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed access records of both site topics, parsed on the fly (see ``clean_records``)."""
    return clean_records(spread(read_table(spark, folder, "access_log")))


def access_log_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Typed access records as the cleaning stream publishes them to the sites' detail topics."""
    from sluice.streaming.cleaning import ROUTE_OF_OUTPUT, read_messages, run_cleaning

    run = run_cleaning(spark, folder, "access_log_clean")
    route = map_values(F.col("output"), ROUTE_OF_OUTPUT).alias("route")
    return read_messages(spark, run).select("seq", route, *RECORD_COLUMNS)


def access_stream_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Every access line in the output that the cleaning stream gave it: a detail topic or the rejects."""
    from sluice.streaming.cleaning import read_outputs, run_cleaning

    return read_outputs(spark, run_cleaning(spark, folder, "access_stream_topics"))


def access_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined access lines with the reason they were rejected."""
    return rejected_lines(spread(read_table(spark, folder, "access_log")))


def site_traffic(records: DataFrame) -> DataFrame:
    """Requests and distinct signed-in users per site route and UTC event hour."""
    return records.groupBy(
        "route", hour_floor(F.col("time")).alias("hour_start")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct(F.when(F.col("userId") != "-", F.col("userId"))).alias("users"),
    )


def hourly_site_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct users per site and event hour, from raw access lines."""
    return site_traffic(access_records(spark, folder))


def site_traffic_approx(records: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct signed-in users per site and hour.

    Partial sketches merge, so the shuffle carries one sketch per group and map
    task instead of distinct (group, user) pairs, and the estimate does not depend
    on row order or partitioning.  A relative error of 0.02 gives 4096 registers
    (about 3 KB per sketch, standard error near 1.6%), so 5% is about three
    standard errors and 10% about six.
    """
    return records.groupBy(
        "route", hour_floor(F.col("time")).alias("hour_start")
    ).agg(
        F.approx_count_distinct(
            F.when(F.col("userId") != "-", F.col("userId")), relative_error
        ).alias("users_approx")
    )


def hourly_distinct_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users per site and event hour."""
    return site_traffic_approx(access_records(spark, folder))


SESSION_GAP_MS = 30 * 60 * 1000


def user_sessions(records: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Event-time sessions per signed-in user: a gap above ``gap_ms`` starts a new one."""
    signed_in = records.where(F.col("userId") != "-").select("seq", "userId", "time", "requestURL")
    sessions = sessionize(
        signed_in, keys=["userId"], time="time", tie="seq", reach=F.col("time") + F.lit(gap_ms),
        out="first_time", checkpoint_input=True,
    )
    return sessions.groupBy("userId", "first_time").agg(
        F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("requestURL").alias("urls"),
    )


def access_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user sessions of cleaned access records, with a 30-minute gap."""
    return user_sessions(access_records(spark, folder))


def page_moves(lines: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """How often, and by how many users, one page was requested right after another in a session.

    Repeated deliveries of a line are dropped before parsing.  A running maximum over a user's
    earlier records gives the one just before, cut into time ranges so that a busy user is
    spread over many tasks; it is in the same session if the gap between them allows.
    """
    delivered = lines.groupBy("topic", "line").agg(F.min("seq").alias("seq"))
    page = F.substring_index("requestURL", "?", 1).alias("page")
    requests = clean_records(delivered).where(F.col("userId") != "-").select("userId", "time", "seq", page)
    followed = running(
        materialize(requests, "page-requests"), order=["time", "seq"], keys=["userId"],
        aggs={"before": ("max", F.struct("time", "seq", "page"))}, inclusive=False,
    )
    moves = followed.where(F.col("time") - F.col("before.time") <= gap_ms)
    return moves.groupBy(F.col("before.page").alias("from_page"), F.col("page").alias("to_page")).agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("userId").alias("users")
    )


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves from page to page within the users' 30-minute sessions."""
    return page_moves(read_table(spark, folder, "access_log"))


REJECT_REASONS = ["field_count", "bad_ip", "bad_time", "bad_request", "bad_param"]


def load_audit(lines: DataFrame) -> DataFrame:
    """What became of the lines of each topic and arrival hour.

    A line is a repeated delivery unless it is the first with its text, so an hour's repeats are
    its lines less the first deliveries that fall into it.  No line has to be joined with others.
    """
    hour = hour_floor_ts(F.col("arrival_ts")).alias("hour_start")
    reason, accepted = F.col("reason"), F.col("reason").isNull()
    counted = parse_access(lines, keep=["arrival_ts"]).groupBy("topic", hour).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(accepted).alias("accepted"),
        *[F.count_if(reason == name).alias(name) for name in REJECT_REASONS],
        F.count("line").alias("texts"),
        F.count_if(accepted & (F.timestamp_millis("time") < hour_floor_ts(F.col("arrival_ts")))).alias("late"),
    )
    first = lines.where(F.col("line").isNotNull()).groupBy("topic", "line").agg(F.min_by("arrival_ts", "seq").alias("arrival_ts"))
    first = first.groupBy("topic", hour).agg(F.count(F.lit(1)).alias("first_deliveries"))
    redelivered = F.col("texts") - F.coalesce("first_deliveries", F.lit(0))
    return counted.join(first, ["topic", "hour_start"], "left").select(
        "topic", "hour_start", "lines", "accepted", *REJECT_REASONS, redelivered.alias("redelivered"), "late"
    )


def access_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw access line accounted for by site topic and arrival hour."""
    return load_audit(spread(read_table(spark, folder, "access_log")))


def access_warehouse_once(spark: SparkSession, folder: str) -> DataFrame:
    """Every access message landed once in the hourly tables, with the number of its deliveries."""
    from sluice.streaming.once import land_once, read_landed

    run = new_run_dir(spark, "access_warehouse_once")
    tasks = parse_tasks(read_table(spark, folder, "access_log"))
    land_once(spark, folder, f"{run}/warehouse", f"{run}/checkpoint", tasks=tasks)
    return read_landed(spark, f"{run}/warehouse").select("table_name", "year", "mmdd", "hour", "seq", "deliveries", *RECORD_COLUMNS)


def to_warehouse_rows(records: DataFrame, zone: str = LOCAL_ZONE, keep: Sequence[Column] = ()) -> DataFrame:
    """Records, and the columns in ``keep``, with their warehouse table and local ``year``/``mmdd``/``hour`` partition."""
    instant = F.timestamp_millis(F.col("time"))
    return records.select(
        *keep,
        *RECORD_COLUMNS,
        map_values(F.col("route"), TABLE_OF_ROUTE).alias("table_name"),
        *hour_partitions(instant, zone),
    )


def land_access_stream(
    spark: SparkSession, source_folder: str, warehouse: str, rejects: str, checkpoint: str
) -> None:
    """Stream raw access lines into the warehouse and the rejects table, then stop.

    Two file-sink queries read the same source, each with its own checkpoint, so
    each output is exactly-once across restarts.  The warehouse is Snappy Parquet
    partitioned by table name and local year, month-day and hour.
    """
    lines = stream_table(spark, source_folder, "access_log")
    run_parquet_stream(
        to_warehouse_rows(clean_records(lines)),
        warehouse,
        f"{checkpoint}/warehouse",
        partition_by=["table_name", "year", "mmdd", "hour"],
    )
    run_parquet_stream(rejected_lines(lines), rejects, f"{checkpoint}/rejects")


def access_log_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Raw access lines cleaned and landed as hourly Parquet tables; the landed rows read back."""
    run = new_run_dir(spark, "access_log_to_warehouse")
    land_access_stream(spark, folder, f"{run}/warehouse", f"{run}/rejects", f"{run}/checkpoint")
    return read_parquet(spark, f"{run}/warehouse", WAREHOUSE_SCHEMA).select(*WAREHOUSE_COLUMNS)


def _twelve_field_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "access_log")
    split = lines.select("seq", "topic", "line", split_fields(F.col("line"), DELIMITER).alias("_f"))
    return split.where(F.col("line").isNotNull() & (F.size("_f") == FIELD_COUNT))


def arity_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Access lines with exactly twelve ``Q``-separated fields, unchanged."""
    return _twelve_field_lines(spark, folder).select("seq", "line")


def route_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every access line with the route of the site topic it came from."""
    lines = read_table(spark, folder, "access_log")
    return lines.select("seq", route_of_topic(F.col("topic")).alias("route"), "line")


def ip_to_long_query(spark: SparkSession, folder: str) -> DataFrame:
    """Client IP text of each twelve-field access line and its 64-bit number."""
    rows = _twelve_field_lines(spark, folder).select("seq", field(F.col("_f"), 1).alias("ip_text"))
    return rows.select("seq", "ip_text", ip_to_long(F.col("ip_text")).alias("ip"))


def request_line(spark: SparkSession, folder: str) -> DataFrame:
    """Method and URL of each twelve-field access line's request line."""
    rows = _twelve_field_lines(spark, folder).select("seq", split_fields(field(F.col("_f"), 4), " ").alias("_r"))
    enough = F.size("_r") >= 2
    return rows.select("seq", F.when(enough, F.get("_r", 0)).alias("method"), F.when(enough, F.get("_r", 1)).alias("url"))


def request_params_query(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request parameter of each access line with a URL and valid segments."""
    rows = _twelve_field_lines(spark, folder).select(
        "seq", split_fields(field(F.col("_f"), 4), " ").alias("_r"), field(F.col("_f"), 7).alias("_body")
    )
    with_url = rows.where(F.size("_r") >= 2).select("seq", F.get("_r", 1).alias("_url"), "_body")
    params = add_request_params(with_url, "_url", "_body", "_params", "_bad")
    kept = fence(params.select("seq", "_params", "_bad")).where(~F.col("_bad"))
    return kept.select("seq", F.explode("_params").alias("param_key", "param_value"))


def log_time(spark: SparkSession, folder: str) -> DataFrame:
    """Access-log and service-log time texts with their epoch milliseconds."""
    from sluice.functions.text import after_last
    from sluice.functions.times import service_log_millis

    access = _twelve_field_lines(spark, folder).select(
        F.lit("access").alias("source"), "seq", field(F.col("_f"), 3).alias("text")
    ).withColumn("epoch_ms", access_log_millis(F.col("text")))
    service = read_table(spark, folder, "service_log").select(
        "seq", split_fields(F.col("line"), "Q").alias("_f")
    ).where(F.size("_f") == 11)
    head = field(F.col("_f"), 1)
    cut = F.length(head) - F.length(after_last(head, " "))
    service = service.select(
        F.lit("service").alias("source"), "seq",
        F.when(F.instr(head, " ") > 0, F.substring(head, 1, cut - 1)).alias("text"),
    ).withColumn("epoch_ms", service_log_millis(F.col("text")))
    return access.unionByName(service)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests: an
# independent parse of access lines into fields, typed values and reject reasons.
ACCESS_PARSE_SQL = r"""
WITH raw AS (
  SELECT seq, topic, line,
    CASE WHEN line IS NULL THEN NULL
         WHEN line = '' THEN ['']
         WHEN rtrim(line, 'Q') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, 'Q'), 'Q') END AS f
  FROM access_log
), fields AS (
  SELECT seq, topic, line, coalesce(len(f) = 12, false) AS twelve,
    f[1] AS ip_text, f[3] AS time_text, f[4] AS req, f[5] AS status, f[7] AS body,
    f[8] AS refer, f[9] AS agent, f[11] AS userId, f[12] AS loginName
  FROM raw
), parts AS (
  SELECT *,
    CASE WHEN ip_text = '' THEN [''] WHEN rtrim(ip_text, '.') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(ip_text, '.'), '.') END AS ip_parts,
    CASE WHEN req = '' THEN [''] WHEN rtrim(req, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(req, ' '), ' ') END AS req_parts
  FROM fields
), typed AS (
  SELECT *,
    CASE WHEN len(ip_parts) <> 4 THEN 0
         WHEN len(list_filter(ip_parts, lambda p: NOT regexp_full_match(p, '[+-]?[0-9]+'))) > 0 THEN NULL
         ELSE (TRY_CAST(ip_parts[1] AS BIGINT) << 24) | (TRY_CAST(ip_parts[2] AS BIGINT) << 16)
              | (TRY_CAST(ip_parts[3] AS BIGINT) << 8) | TRY_CAST(ip_parts[4] AS BIGINT) END AS ip,
    CASE WHEN regexp_full_match(time_text, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
         THEN epoch_ms(try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z')) END AS time,
    CASE WHEN len(req_parts) >= 2 THEN req_parts[1] END AS requestType,
    CASE WHEN len(req_parts) >= 2 THEN req_parts[2] END AS requestURL
  FROM parts
), checked AS (
  SELECT *,
    CASE WHEN instr(requestURL, '?') > 1 THEN substr(requestURL, instr(requestURL, '?') + 1) END AS query
  FROM typed
), access AS (
  SELECT *,
    CASE WHEN NOT twelve THEN 'field_count'
         WHEN ip IS NULL THEN 'bad_ip'
         WHEN time IS NULL THEN 'bad_time'
         WHEN requestURL IS NULL THEN 'bad_request'
         WHEN coalesce(regexp_matches(query, '(^|&)=+(&|$)'), false)
              OR (body <> '-' AND regexp_matches(body, '(^|&)=+(&|$)')) THEN 'bad_param' END AS reason,
    CASE topic WHEN 'access_shop' THEN 'shop' WHEN 'access_sns' THEN 'sns' END AS route
  FROM checked
)
"""

ACCESS_LOG_REJECTS_SQL = ACCESS_PARSE_SQL + """
SELECT seq, topic, reason, line FROM access WHERE reason IS NOT NULL
"""

HOURLY_SITE_TRAFFIC_SQL = ACCESS_PARSE_SQL + """
SELECT route, to_timestamp((time - time % 3600000) / 1000) AS hour_start,
       count(*) AS requests,
       count(DISTINCT CASE WHEN userId <> '-' THEN userId END) AS users
FROM access WHERE reason IS NULL
GROUP BY 1, 2
"""

ACCESS_USER_SESSIONS_SQL = ACCESS_PARSE_SQL + """
, signed AS (
  SELECT seq, userId, time, requestURL,
    max(time) OVER (PARTITION BY userId ORDER BY time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM access WHERE reason IS NULL AND userId <> '-'
), numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR time > prev + 1800000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY userId ORDER BY time, seq ROWS UNBOUNDED PRECEDING) AS session_no
  FROM signed
)
SELECT userId, min(time) AS first_time, max(time) AS last_time, count(*) AS requests,
       count(DISTINCT requestURL) AS urls
FROM numbered GROUP BY userId, session_no
"""

ARITY_FILTER_SQL = ACCESS_PARSE_SQL + """
SELECT seq, line FROM access WHERE twelve AND line IS NOT NULL
"""

ROUTE_BY_SOURCE_SQL = """
SELECT seq, CASE topic WHEN 'access_shop' THEN 'shop' WHEN 'access_sns' THEN 'sns' END AS route, line
FROM access_log
"""

IP_TO_LONG_SQL = ACCESS_PARSE_SQL + """
SELECT seq, ip_text, ip FROM access WHERE twelve
"""

REQUEST_LINE_SQL = ACCESS_PARSE_SQL + """
SELECT seq, requestType AS method, requestURL AS url FROM access WHERE twelve
"""

LOG_TIME_SQL = ACCESS_PARSE_SQL + r"""
, service_raw AS (
  SELECT seq, line,
    CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN rtrim(line, 'Q') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, 'Q'), 'Q') END AS f
  FROM service_log
), service_text AS (
  SELECT seq, CASE WHEN instr(f[1], ' ') > 0
                   THEN left(f[1], length(f[1]) - length(regexp_extract(f[1], '[^ ]*$')) - 1) END AS text
  FROM service_raw WHERE len(f) = 11
)
SELECT 'access' AS source, seq, time_text AS text, time AS epoch_ms FROM access WHERE twelve
UNION ALL
SELECT 'service', seq, text,
  CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2} ?[0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN epoch_ms(timezone('Asia/Shanghai', try_strptime(
              regexp_replace(text, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ?', '\1 '), '%Y-%m-%d %H:%M:%S'))) END
FROM service_text
"""

ACCESS_PARAMS_SQL = ACCESS_PARSE_SQL + r"""
, flagged AS (
  SELECT *, coalesce(regexp_matches(query, '(^|&)=+(&|$)'), false)
            OR (body <> '-' AND regexp_matches(body, '(^|&)=+(&|$)')) AS bad_param
  FROM access
), segments AS (
  SELECT seq, list_concat(
      CASE WHEN query IS NULL THEN []::VARCHAR[] WHEN query = '' THEN ['']
           WHEN rtrim(query, '&') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(query, '&'), '&') END,
      CASE WHEN body = '-' THEN []::VARCHAR[] WHEN body = '' THEN ['']
           WHEN rtrim(body, '&') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(body, '&'), '&') END) AS segs
  FROM flagged WHERE twelve AND requestURL IS NOT NULL AND NOT bad_param
), pieces AS (
  SELECT seq, idx, CASE WHEN s = '' THEN [''] ELSE string_split(rtrim(s, '='), '=') END AS p
  FROM (SELECT seq, unnest(segs) AS s, generate_subscripts(segs, 1) AS idx FROM segments)
), params AS (
  SELECT seq, idx, p[1] AS param_key, coalesce(p[2], '') AS param_value FROM pieces
  QUALIFY row_number() OVER (PARTITION BY seq, p[1] ORDER BY idx DESC) = 1
)
"""

REQUEST_PARAMS_SQL = ACCESS_PARAMS_SQL + "SELECT seq, param_key, param_value FROM params"

ACCESS_RECORDS_SQL = ACCESS_PARAMS_SQL + r"""
, maps AS (
  SELECT seq, map_from_entries(list({'k': param_key, 'v': param_value} ORDER BY idx)) AS attrs
  FROM params GROUP BY seq
), records AS (
  SELECT a.seq, a.route, a.ip, a.time, a.requestType, a.requestURL, a.status, a.refer, a.agent,
         coalesce(m.attrs, MAP {}::MAP(VARCHAR, VARCHAR)) AS requestAttr, a.userId, a.loginName
  FROM access a LEFT JOIN maps m USING (seq) WHERE a.reason IS NULL
)
"""

ACCESS_LOG_CLEAN_SQL = ACCESS_RECORDS_SQL + "SELECT * FROM records"

ACCESS_LOG_TO_WAREHOUSE_SQL = ACCESS_RECORDS_SQL + """
SELECT CASE route WHEN 'shop' THEN 'dwd_shop_access_model' WHEN 'sns' THEN 'sns_shop_access_model' END AS table_name,
  strftime(make_timestamp(time * 1000) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Shanghai', '%Y') AS year,
  strftime(make_timestamp(time * 1000) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Shanghai', '%m%d') AS mmdd,
  strftime(make_timestamp(time * 1000) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Shanghai', '%H') AS hour,
  ip, time, requestType, requestURL, status, refer, agent, requestAttr, userId, loginName
FROM records
"""

TOPIC_MESSAGES_SQL = ACCESS_RECORDS_SQL + """
SELECT CASE route WHEN 'shop' THEN 'dwd_access_shop' WHEN 'sns' THEN 'dwd_access_sns' END AS topic,
  to_json({'ip': ip, 'time': time, 'requestType': requestType, 'requestURL': requestURL, 'status': status,
           'refer': refer, 'agent': agent, 'requestAttr': requestAttr, 'userId': userId,
           'loginName': loginName})::VARCHAR AS value
FROM records
"""

TOPIC_SINK_SQL = "SELECT topic, value FROM (" + TOPIC_MESSAGES_SQL + ")"
TOPIC_SINK_PARTITIONED_SQL = "SELECT topic, 0 AS partition, value FROM (" + TOPIC_MESSAGES_SQL + ")"
