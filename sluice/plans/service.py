"""Service-call logs: routing, response unwrapping and item warehouse tables.

A service line has eleven ``Q`` fields: time and IP, user id, login, URL, request
JSON, response envelope JSON, action class, method, service class, service method
and payload type.  The action's prefix routes a line to the shop or sns site.
A list payload type (ending in ``>``) yields one row per element of the
envelope's ``items`` array; any other type yields one row holding ``items``.
Items stay JSON text; decoding into typed columns happens per item class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import jsontext as J
from sluice.functions.network import ip_to_long
from sluice.functions.text import after_last, field, snake_case, split_fields
from sluice.functions.times import LOCAL_ZONE, millis_bucket_name, service_log_millis
from sluice.operators.conform import conform
from sluice.operators.fence import fence
from sluice.session import new_run_dir
from sluice.sinks.files import read_parquet, run_parquet_stream, write_parquet
from sluice.sources.tables import parse_tasks, read_table, spread, stream_table

DELIMITER = "Q"
FIELD_COUNT = 11
# Action prefixes in the order they are tried, and the site route each selects.
ROUTE_PREFIXES = [("app.shop", "shop"), ("app.sns", "sns")]
# Warehouse layer of each site route.
LAYER_OF_ROUTE = {"shop": "dwd_shop", "sns": "sns_shop"}

ITEM_COLUMNS = ["seq", "item_pos", "route", "time", "url", "class_name", "ip", "user_id", "login", "item"]


def service_fields(lines: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Lines with exactly eleven fields, as ``seq``, ``arrival_ts`` and the array ``f``."""
    split = lines.select("seq", "arrival_ts", split_fields(F.col("line"), delimiter).alias("f"))
    return split.where(F.size("f") == FIELD_COUNT)


def route_by_action(action) -> F.Column:
    """The route of the first prefix the action starts with, or null."""
    expr = None
    for prefix, route in ROUTE_PREFIXES:
        expr = F.when(action.startswith(prefix), route) if expr is None else expr.when(action.startswith(prefix), route)
    return expr


def element_type(type_text) -> tuple:
    """``(is_list, class_name)`` of a payload type such as ``List<app.model.Goods>``."""
    is_list = type_text.endswith(">")
    start = F.instr(type_text, "<") + 1
    inner = F.substring(type_text, start, F.length(type_text) - start)
    return is_list, F.when(is_list, inner).otherwise(type_text)


def parse_service(lines: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """One row per eleven-field line with the request context, routing and rejection reason."""
    fields = service_fields(lines, delimiter)
    f = F.col("f")
    head = field(f, 1)
    cut = F.length(head) - F.length(after_last(head, " "))
    time_text = F.when(F.instr(head, " ") > 0, F.substring(head, 1, cut - 1))
    ip_text = F.when(F.instr(head, " ") > 0, after_last(head, " "))
    is_list, class_name = element_type(field(f, 11))
    base = fields.select(
        "seq",
        route_by_action(field(f, 7)).alias("route"),
        service_log_millis(time_text).alias("time"),
        ip_to_long(ip_text).alias("ip"),
        field(f, 4).alias("url"),
        class_name.alias("class_name"),
        is_list.alias("is_list"),
        field(f, 2).alias("user_id"),
        field(f, 3).alias("login"),
        field(f, 6).alias("envelope"),
    )
    parsed = fence(base.select("*", J.parse(F.col("envelope")).alias("_doc")))
    doc = F.col("_doc")
    envelope_ok = J.is_json_object(F.col("envelope"), doc)
    items_kind = J.json_type(doc, "$.items")
    staged = fence(parsed.select(*base.columns, envelope_ok.alias("_env_ok"), items_kind.alias("_items_kind"),
                                 F.try_variant_get(doc, "$.items", "variant").alias("_items")))
    reason = (
        F.when(F.col("time").isNull(), "bad_time")
        .when(F.col("ip").isNull(), "bad_ip")
        .when(~F.col("_env_ok"), "bad_envelope")
        .when(F.col("is_list") & ~F.coalesce(F.col("_items_kind").startswith("ARRAY"), F.lit(False)), "bad_items")
    )
    return staged.select("*", reason.alias("reason"))


def payload_items(parsed: DataFrame, rejected: Column | None = None) -> DataFrame:
    """One row per returned item: list elements in order, or the single ``items`` value.

    Lines for which ``rejected`` holds give one row without an item.  Items keep their own JSON text (key order and spelling as sent); only string
    items, whose text is read unquoted by ``from_json``, are re-encoded.
    """
    texts = F.from_json(F.col("envelope"), "items array<string>")["items"]
    values = F.try_variant_get(F.col("_items"), "$", "array<variant>")
    as_list = F.transform(
        texts,
        lambda text, i: F.when(F.schema_of_variant(F.get(values, i)) == "STRING", F.to_json(F.get(values, i)))
        .otherwise(text),
    )
    single_text = F.from_json(F.col("envelope"), "items string")["items"]
    single = F.when(F.col("_items_kind") == "STRING", F.to_json(F.col("_items"))).when(
        F.col("_items_kind") != "VOID", single_text
    )
    items = F.when(F.col("is_list"), as_list).otherwise(F.array(single))
    if rejected is not None:
        items = F.when(rejected, F.array(F.lit(None).cast("string"))).otherwise(items)
    return parsed.select("*", F.posexplode(items).alias("item_pos", "item")).withColumn(
        "item_pos", F.col("item_pos").cast("int")
    )


def service_items(lines: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Routed item rows with their request context; rejected and unrouted lines give none."""
    parsed = parse_service(lines, delimiter)
    ok = parsed.where(F.col("reason").isNull() & F.col("route").isNotNull())
    return payload_items(ok).select(*ITEM_COLUMNS)


def service_rejects(lines: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Eleven-field lines that cannot be unwrapped, with the first reason."""
    parsed = parse_service(lines, delimiter)
    return parsed.where(F.col("reason").isNotNull()).select("seq", "route", "reason")


def service_log_items(spark: SparkSession, folder: str) -> DataFrame:
    """One routed row per item returned by a service call, as the service stream writes them."""
    run = new_run_dir(spark, "service_log_items")
    tasks = parse_tasks(read_table(spark, folder, "service_log"))
    land_service_outputs(spark, folder, f"{run}/outputs", f"{run}/checkpoint", tasks=tasks)
    return read_service_items(spark, f"{run}/outputs")


def route_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Service-log rows routed to shop or sns by the first matching action prefix."""
    fields = service_fields(read_table(spark, folder, "service_log"))
    action = field(F.col("f"), 7)
    return fields.select("seq", route_by_action(action).alias("route"), action.alias("action")).where(
        F.col("route").isNotNull()
    )


def element_type_query(spark: SparkSession, folder: str) -> DataFrame:
    """List-ness and element class name of each service line's payload type."""
    fields = service_fields(read_table(spark, folder, "service_log"))
    type_text = field(F.col("f"), 11)
    is_list, class_name = element_type(type_text)
    return fields.select("seq", type_text.alias("type_text"), is_list.alias("is_list"), class_name.alias("class_name"))


def payload_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Service response envelopes unwrapped into one row per returned item."""
    parsed = parse_service(spread(read_table(spark, folder, "service_log")))
    ok = parsed.where(F.col("_env_ok") & (~F.col("is_list") | F.coalesce(F.col("_items_kind").startswith("ARRAY"), F.lit(False))))
    return payload_items(ok).select("seq", "item_pos", "item")


def snake_case_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct class names (action, service class, element class) with their snake-case form."""
    fields = service_fields(read_table(spark, folder, "service_log"))
    f = F.col("f")
    _, class_name = element_type(field(f, 11))
    names = fields.select(
        F.explode(F.array(after_last(field(f, 7), "."), after_last(field(f, 9), "."), after_last(class_name, "."))).alias("name")
    ).distinct()
    return names.select("name", snake_case(F.col("name")).alias("snake"))


ITEM_SCHEMA = (
    "seq bigint, item_pos int, time bigint, url string, class_name string, ip bigint, "
    "user_id string, login string, item string, table_name string, bucket string"
)


def item_tables(items: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Item rows with ``table_name`` (site layer and snake-cased class) and local hour ``bucket``."""
    layer = F.when(F.col("route") == "shop", LAYER_OF_ROUTE["shop"]).when(F.col("route") == "sns", LAYER_OF_ROUTE["sns"])
    model = after_last(F.col("class_name"), ".")
    return items.select(
        F.concat(layer, F.lit("_"), snake_case(model)).alias("table_name"),
        millis_bucket_name(F.col("time"), "yyyy-MM-dd--HH", zone).alias("bucket"),
        "seq", "item_pos", "time", "url", "class_name", "ip", "user_id", "login", "item",
    )


def service_items_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Routed service items landed under site layer + item class tables by local hour."""
    lines = spread(read_table(spark, folder, "service_log"))
    run = new_run_dir(spark, "service_items_warehouse")
    write_parquet(item_tables(service_items(lines)), f"{run}/tables", partition_by=["table_name", "bucket"])
    write_parquet(service_rejects(lines), f"{run}/rejects")
    return read_parquet(spark, f"{run}/tables", ITEM_SCHEMA).select(
        "table_name", "bucket", "seq", "item_pos", "time", "url", "class_name", "ip", "user_id", "login", "item"
    )


# Goods item fields as the service declares them; ``conform`` widens them for Parquet.
GOODS_FIELDS = [
    ("goodsSn", "string"), ("goodsId", "int"), ("goodsCname", "string"), ("goodsEname", "string"),
    ("goodsImg", "string"), ("goodsPrice", "double"), ("remainHour", "int"),
]


def conform_goods(items: DataFrame, profile: str = "parquet", keep: Sequence[str] = ()) -> DataFrame:
    """Shop items that are JSON objects, bound by name and conformed to ``profile``."""
    objects = items.where((F.col("route") == "shop") & J.is_json_object(F.col("item")))
    doc = J.parse(F.col("item"))
    columns = []
    for name, kind in GOODS_FIELDS:
        path = f"$.{name}"
        if kind == "string":
            columns.append(J.string_field(doc, path).alias(name))
        elif kind == "int":
            value = J.integer_field(doc, path)
            in_range = value.between(-(2**31), 2**31 - 1)
            columns.append(F.when(in_range, value.cast("int")).alias(name))
        else:
            number = J.json_type(doc, path).isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | J.json_type(doc, path).startswith("DECIMAL")
            columns.append(F.when(number, F.try_variant_get(doc, path, "double")).alias(name))
    return conform(objects.select("seq", "item_pos", *keep, *columns), profile)


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """Goods items of the shop route conformed to the warehouse Parquet types."""
    return conform_goods(service_items(spread(read_table(spark, folder, "service_log"))))


def latest_goods(items: DataFrame) -> DataFrame:
    """Each item's state in its latest row by log time, and how often it was served.

    The state is one struct that starts with the time, so the latest row is a maximum, which
    combines before the shuffle however often an item is served.
    """
    goods = conform_goods(items, keep=["time"]).where(F.col("goodsId").isNotNull())
    fields = [name for name, _ in GOODS_FIELDS if name != "goodsId"]
    latest = F.max(F.struct("time", "seq", "item_pos", *fields)).alias("latest")
    served = goods.groupBy("goodsId").agg(latest, F.count(F.lit(1)).alias("times_served"))
    return served.select(
        F.col("goodsId").cast("bigint").alias("goodsId"), *[f"latest.{name}" for name in fields],
        F.col("latest.time").alias("last_time"), "times_served",
    )


def goods_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The current goods catalogue, built from the items that service calls returned."""
    return latest_goods(service_items(spread(read_table(spark, folder, "service_log"))))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
SERVICE_FIELDS_SQL = """
WITH raw AS (
  SELECT seq, CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN rtrim(line, 'Q') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(line, 'Q'), 'Q') END AS f
  FROM service_log
), eleven AS (
  SELECT seq, f, f[7] AS action, f[9] AS service_class, f[11] AS type_text,
    CASE WHEN ends_with(f[11], '>')
         THEN substr(f[11], instr(f[11], '<') + 1, length(f[11]) - instr(f[11], '<') - 1) ELSE f[11] END AS class_name
  FROM raw WHERE len(f) = 11
)
"""

ROUTE_BY_PREFIX_SQL = SERVICE_FIELDS_SQL + """
SELECT seq, CASE WHEN starts_with(action, 'app.shop') THEN 'shop' ELSE 'sns' END AS route, action
FROM eleven WHERE starts_with(action, 'app.shop') OR starts_with(action, 'app.sns')
"""

ELEMENT_TYPE_SQL = SERVICE_FIELDS_SQL + """
SELECT seq, type_text, ends_with(type_text, '>') AS is_list, class_name FROM eleven
"""

SNAKE_CASE_SQL = SERVICE_FIELDS_SQL + r"""
, names AS (
  SELECT DISTINCT regexp_extract(n, '[^.]*$') AS name
  FROM (SELECT unnest([action, service_class, class_name]) AS n FROM eleven)
)
SELECT name, lower(regexp_replace(name, '([a-z])([A-Z])', '\1_\2', 'g')) AS snake FROM names
"""


REJECTS = "rejects"
OUTPUT_SCHEMA = (
    "seq bigint, item_pos int, route string, time bigint, url string, class_name string, ip bigint, "
    "user_id string, login string, item string, reason string, output string"
)


def service_outputs(lines: DataFrame) -> DataFrame:
    """Items and rejected lines in one pass, each row with its ``output``: its route or ``rejects``."""
    parsed = parse_service(lines)
    rejected = F.col("reason").isNotNull()
    rows = payload_items(parsed.where(rejected | F.col("route").isNotNull()), rejected)
    return rows.select(*ITEM_COLUMNS, "reason", F.when(rejected, REJECTS).otherwise(F.col("route")).alias("output"))


def land_service_outputs(spark: SparkSession, source_folder: str, outputs: str, checkpoint: str,
                         tasks: int | None = None) -> None:
    """Stream service lines into item rows of each site and rejects with a reason; rerun to continue.

    The outputs are partitions of one file sink, which commits a micro-batch to all of them at once.
    """
    lines = spread(stream_table(spark, source_folder, "service_log"), tasks)
    run_parquet_stream(service_outputs(lines), outputs, checkpoint, partition_by=["output"])


def read_service_items(spark: SparkSession, outputs: str) -> DataFrame:
    return read_parquet(spark, outputs, OUTPUT_SCHEMA).where(F.col("output") != REJECTS).select(*ITEM_COLUMNS)


def read_service_rejects(spark: SparkSession, outputs: str) -> DataFrame:
    return read_parquet(spark, outputs, OUTPUT_SCHEMA).where(F.col("output") == REJECTS).select("seq", "route", "reason")


SERVICE_ITEMS_SQL = SERVICE_FIELDS_SQL + r"""
, context AS (
  SELECT seq, f,
    CASE WHEN starts_with(action, 'app.shop') THEN 'shop' WHEN starts_with(action, 'app.sns') THEN 'sns' END AS route,
    CASE WHEN instr(f[1], ' ') > 0
         THEN left(f[1], length(f[1]) - length(regexp_extract(f[1], '[^ ]*$')) - 1) END AS time_text,
    CASE WHEN instr(f[1], ' ') > 0 THEN regexp_extract(f[1], '[^ ]*$') END AS ip_text,
    ends_with(type_text, '>') AS is_list, class_name,
    CASE WHEN json_valid(f[6]) AND json_type(f[6]) = 'OBJECT' THEN f[6]::JSON END AS envelope
  FROM eleven
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} ?[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN epoch_ms(timezone('Asia/Shanghai', try_strptime(
                regexp_replace(time_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ?', '\1 '), '%Y-%m-%d %H:%M:%S'))) END AS time,
    CASE WHEN ip_text = '' THEN [''] WHEN rtrim(ip_text, '.') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(ip_text, '.'), '.') END AS ip_parts
  FROM context
), valid AS (
  SELECT *,
    CASE WHEN len(ip_parts) <> 4 THEN 0
         WHEN len(list_filter(ip_parts, lambda p: NOT regexp_full_match(p, '[+-]?[0-9]+'))) > 0 THEN NULL
         ELSE (TRY_CAST(ip_parts[1] AS BIGINT) << 24) | (TRY_CAST(ip_parts[2] AS BIGINT) << 16)
              | (TRY_CAST(ip_parts[3] AS BIGINT) << 8) | TRY_CAST(ip_parts[4] AS BIGINT) END AS ip
  FROM typed
), accepted AS (
  SELECT * FROM valid
  WHERE route IS NOT NULL AND time IS NOT NULL AND ip IS NOT NULL AND envelope IS NOT NULL
    AND (NOT is_list OR coalesce(json_type(envelope, '$.items') = 'ARRAY', false))
), items AS (
  SELECT seq, route, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS item_pos, unnest(arr) AS item
  FROM (SELECT seq, route, CAST(json_extract(envelope, '$.items') AS JSON[]) AS arr FROM accepted WHERE is_list)
  UNION ALL
  SELECT seq, route, 0, CASE WHEN json_type(envelope, '$.items') <> 'NULL' THEN json_extract(envelope, '$.items') END
  FROM accepted WHERE NOT is_list
)
"""


def _goods_int(name: str) -> str:
    return (f"CASE WHEN json_type(item, '$.{name}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(TRY_CAST(item ->> '$.{name}' AS INTEGER) AS BIGINT) END AS {name}")


def _goods_string(name: str) -> str:
    return f"CASE WHEN json_type(item, '$.{name}') = 'VARCHAR' THEN item ->> '$.{name}' END AS {name}"


CONFORM_TYPES_SQL = SERVICE_ITEMS_SQL + f"""
SELECT seq, item_pos, {_goods_string("goodsSn")}, {_goods_int("goodsId")}, {_goods_string("goodsCname")},
  {_goods_string("goodsEname")}, {_goods_string("goodsImg")},
  CASE WHEN json_type(item, '$.goodsPrice') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN TRY_CAST(item ->> '$.goodsPrice' AS DOUBLE) END AS goodsPrice,
  {_goods_int("remainHour")}
FROM items WHERE route = 'shop' AND json_type(item) = 'OBJECT'
"""

SERVICE_LOG_ITEMS_SQL = SERVICE_ITEMS_SQL + """
SELECT i.seq, i.item_pos, i.route, a.time, f[4] AS url, a.class_name, a.ip, f[2] AS user_id, f[3] AS login,
       i.item::VARCHAR AS item
FROM items i JOIN accepted a USING (seq)
"""

PAYLOAD_EXPLODE_SQL = SERVICE_FIELDS_SQL + r"""
, enveloped AS (
  SELECT seq, ends_with(type_text, '>') AS is_list, f[6]::JSON AS envelope FROM eleven
  WHERE json_valid(f[6]) AND json_type(f[6]) = 'OBJECT'
)
SELECT seq, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS item_pos, unnest(arr)::VARCHAR AS item
FROM (SELECT seq, CAST(json_extract(envelope, '$.items') AS JSON[]) AS arr FROM enveloped
      WHERE is_list AND json_type(envelope, '$.items') = 'ARRAY')
UNION ALL
SELECT seq, 0, CASE WHEN json_type(envelope, '$.items') <> 'NULL' THEN json_extract(envelope, '$.items')::VARCHAR END
FROM enveloped WHERE NOT is_list
"""

SERVICE_ITEMS_WAREHOUSE_SQL = SERVICE_ITEMS_SQL + r"""
SELECT CASE i.route WHEN 'shop' THEN 'dwd_shop' ELSE 'sns_shop' END || '_'
         || lower(regexp_replace(regexp_extract(a.class_name, '[^.]*$'), '([a-z])([A-Z])', '\1_\2', 'g')) AS table_name,
       strftime(make_timestamp(a.time * 1000) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Shanghai', '%Y-%m-%d--%H') AS bucket,
       i.seq, i.item_pos, a.time, f[4] AS url, a.class_name, a.ip, f[2] AS user_id, f[3] AS login,
       i.item::VARCHAR AS item
FROM items i JOIN accepted a USING (seq)
"""
