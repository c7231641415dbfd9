"""A table of its own for every class of item that service calls return.

The columns follow from the items: one pass finds the fields of every class and the
narrowest type that holds all their values, then each class is written as Parquet with its
fields as typed columns.  The driver sees only the names and types of columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import jsontext as J
from sluice.plans.service import item_tables, service_items
from sluice.session import new_run_dir
from sluice.sinks.files import materialize, write_parquet
from sluice.sources.tables import read_table, spread

REQUEST = ["time", "url", "ip", "user_id", "login"]
OBJECT_SCHEMA = (
    "request struct<time: bigint, url: string, ip: bigint, user_id: string, login: string>, "
    "fields map<string, string>, kinds map<string, string>, table_name string"
)
COLUMN_SCHEMA = "table_name string, column_name string, column_type string, items bigint, filled bigint"


@contextmanager
def exact_names(spark: SparkSession) -> Iterator[None]:
    """Tell columns apart whose names differ in case only."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def item_objects(items: DataFrame) -> DataFrame:
    """Items that are JSON objects: their request, each field's value as text and its JSON type.

    Nulls are left out, and of a repeated name the last value counts.
    """
    objects = item_tables(items).where(J.is_json_object(F.col("item")))
    values = F.try_variant_get(J.parse(F.col("item")), "$", "map<string,variant>")
    values = F.map_filter(values, lambda _, v: F.coalesce(F.schema_of_variant(v), F.lit("VOID")) != "VOID")
    return objects.select(F.struct(*REQUEST).alias("request"), values.alias("_values"), "table_name", "item").select(
        "request",
        F.transform_values("_values", lambda _, v: F.try_variant_get(v, "$", "string")).alias("fields"),
        F.transform_values("_values", lambda _, v: F.schema_of_variant(v)).alias("kinds"),
        "table_name",
        F.json_object_keys("item").alias("names"),
    )


def column_types(objects: DataFrame) -> DataFrame:
    """The type of every field of every table: ``bigint``, ``double``, ``boolean`` or ``string``."""
    named = objects.select("table_name", "kinds", F.explode(F.array_distinct("names")).alias("column_name"))
    kind = F.element_at("kinds", F.col("column_name"))
    whole = kind == "BIGINT"
    number = whole | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    found = named.select("table_name", "column_name", whole.alias("whole"), number.alias("number"), (kind == "BOOLEAN").alias("truth"))
    column_type = (
        F.when(F.bool_and("whole"), "bigint").when(F.bool_and("number"), "double").when(F.bool_and("truth"), "boolean").otherwise("string")
    )
    return found.groupBy("table_name", "column_name").agg(column_type.alias("column_type"))


def write_class_tables(objects: DataFrame, warehouse: str) -> dict[str, tuple[str, dict[str, str]]]:
    """Write each table under ``warehouse``; its path and the types of its item columns by table name.

    The request of each item is a struct beside them, ``request`` with as many underscores
    before it as keep it apart from the items' own fields.
    """
    spark = objects.sparkSession
    staged = f"{new_run_dir(spark, 'item-objects')}/data"
    write_parquet(objects, staged, partition_by=["table_name"])
    objects = spark.read.schema(f"{OBJECT_SCHEMA}, names array<string>").parquet(staged)
    columns: dict[str, dict[str, str]] = {r.table_name: {} for r in objects.select("table_name").distinct().collect()}
    for r in column_types(objects).orderBy("table_name", "column_name").collect():
        columns[r.table_name][r.column_name] = r.column_type
    written = {}
    for table, types in columns.items():
        request = "request"
        while request in types:
            request = f"_{request}"
        typed = [F.element_at("fields", F.lit(name)).cast(kind).alias(name) for name, kind in types.items()]
        path = f"{warehouse}/{quote(table, safe='')}"
        with exact_names(spark):
            rows = objects.where(F.col("table_name") == table).select(F.col("request").alias(request), *typed)
            rows.write.option("compression", "snappy").parquet(path)
        written[table] = path, types
    return written


def filled_columns(spark: SparkSession, written: dict[str, tuple[str, dict[str, str]]]) -> DataFrame:
    """Rows of each written table and non-null values of each of its item columns."""
    with exact_names(spark):
        found = [spark.createDataFrame([], COLUMN_SCHEMA)]
        for table, (path, types) in written.items():
            rows = spark.read.parquet(path)
            kinds = dict(rows.dtypes)
            # Columns are taken by place, as any text may be a name.
            rows = rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])
            place = {name: f"c{i}" for i, name in enumerate(kinds)}
            counts = [
                F.struct(F.lit(name).alias("column_name"), F.lit(kinds[name]).alias("column_type"),
                         F.count("*").alias("items"), F.count(place[name]).alias("filled"))
                for name in types
            ]
            if counts:
                found.append(rows.agg(F.array(*counts).alias("_c")).select(F.lit(table).alias("table_name"), F.inline("_c")))
        return materialize(reduce(DataFrame.union, found), "filled-columns")


def service_class_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the tables made for the classes of served items, with how often it is filled."""
    objects = item_objects(service_items(spread(read_table(spark, folder, "service_log"))))
    return filled_columns(spark, write_class_tables(objects, f"{new_run_dir(spark, 'service_class_tables')}/tables"))
