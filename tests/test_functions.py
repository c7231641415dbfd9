"""Edge cases of the per-row parsing rules, on rows built here."""

import pytest
from pyspark.sql import functions as F

from sluice.functions import jsontext as J
from sluice.functions.network import ip_to_long
from sluice.functions.requests import add_request_params
from sluice.functions.text import first_word, snake_case, split_fields, tokens
from sluice.functions.times import access_log_millis, bucket_name, service_log_millis


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_split_drops_trailing_empty_pieces(spark):
    got = one_column(spark, ["aQbQ", "", "QQ", "aQQb", None], lambda c: split_fields(c, "Q"))
    assert got == [["a", "b"], [""], [], ["a", "", "b"], None]


def test_tokens_keep_leading_and_inner_empty_tokens(spark):
    got = one_column(spark, [" a  b ", "", "   ", "a\tb"], tokens)
    assert got == [["", "a", "", "b"], [""], [], ["a\tb"]]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("192.168.200.101", 3232286821), ("1.2.3", 0), ("::1", 0), ("", 0), ("0.0.1.256", 256),
        ("300.1.1.1", 5033230593), ("a.b.c.d", None), ("1.2.3.4.", 16909060), ("1..2.3", None),
    ],
)
def test_ip_to_long(spark, text, expected):
    assert one_column(spark, [text], ip_to_long) == [expected]


def test_access_time_honours_offset_and_rejects_impossible_dates(spark):
    got = one_column(
        spark,
        ["15/Sep/2020:14:56:14 +0800", "15/Sep/2020:06:56:14 +0000", "31/Apr/2026:08:00:23 +0800",
         "04/May/2026:25:00:23 +0800", "4/May/2026:08:00:23 +0800", "04/May/2026:08:00:23 +0800 x"],
        access_log_millis,
    )
    assert got == [1600152974000, 1600152974000, None, None, None, None]


def test_service_time_accepts_both_layouts_in_local_zone(spark):
    got = one_column(spark, ["2020-09-15 12:01:20", "2020-09-1512:01:20", "2020-02-30 12:00:00"], service_log_millis)
    assert got == [1600142480000, 1600142480000, None]


def test_bucket_names_ignore_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1600152974000,)], "ms bigint")
        got = df.select(bucket_name(F.timestamp_millis("ms"), "yyyy/MMdd/HH")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == "2020/0915/14"


@pytest.mark.parametrize(
    "url,body,expected",
    [
        ("/cart?item=7&n=1", "n=2&gift", {"item": "7", "n": "2", "gift": ""}),
        ("/p?a=1&b&a=2=3", "-", {"a": "2", "b": ""}),
        ("/p?", "-", {"": ""}),
        ("?a=1", "-", {}),
        ("/p?a=%20", "-", {"a": "%20"}),
        ("/x", "", {"": ""}),
        ("/x?&&", "-", {}),
        ("/x?a=1&=&b", "-", None),
        ("/x", "==", None),
    ],
)
def test_request_params(spark, url, body, expected):
    df = spark.createDataFrame([(url, body)], "u string, b string")
    row = add_request_params(df, "u", "b", "params", "bad").first()
    assert row["params"] == expected
    assert row["bad"] == (expected is None)


def test_json_object_test(spark):
    values = ['{}', ' {"a": 1} ', '{\n "a": "x"\n}', '[{"a":1}]', '1', 'null', '{bad', '', '{"a":1} x',
              '{"a":1}]', None]
    assert one_column(spark, values, J.is_json_object) == [True, True, True] + [False] * 8


def test_typed_json_fields_do_not_coerce(spark):
    df = spark.createDataFrame([('{"s":"x","i":5,"f":1.5,"t":"7","m":{"k":"v"},"m2":{"k":1},"n":null}',)], "v string")
    doc = J.parse(F.col("v"))
    row = df.select(
        J.string_field(doc, "$.s"), J.string_field(doc, "$.i"), J.integer_field(doc, "$.i"),
        J.integer_field(doc, "$.f"), J.integer_field(doc, "$.t"), J.string_map_field(doc, "$.m"),
        J.string_map_field(doc, "$.m2"), J.string_field(doc, "$.n"), J.string_field(doc, "$.missing"),
    ).first()
    assert tuple(row) == ("x", None, 5, None, None, {"k": "v"}, None, None, None)


def test_snake_case_and_first_word(spark):
    assert one_column(spark, ["AccessModel", "requestURL", "HTTPServer2Log"], snake_case) == [
        "access_model", "request_url", "httpserver2log"]
    assert one_column(spark, ["中国 Asia", "China", " lead", "a\tb c"], first_word) == ["中国", "China", "", "a\tb"]


def test_conform_profiles(spark):
    import datetime

    from sluice.operators.conform import conform

    df = spark.createDataFrame(
        [(1, 2, 3, datetime.date(2020, 9, 15), {"a": 1}, "x", 1.5)],
        "b tinyint, s smallint, i int, d date, m map<string,int>, t string, f double")
    parquet = conform(df, "parquet")
    assert [t for _, t in parquet.dtypes] == ["bigint", "bigint", "bigint", "bigint", "map<string,string>", "string", "double"]
    assert parquet.first()["d"] == 1600128000000
    avro = conform(df, "avro")
    assert [t for _, t in avro.dtypes][:3] == ["int", "int", "int"]


def test_objects_with_repeated_keys_are_kept_and_the_last_value_counts(spark):
    texts = ['{"a":1,"a":2}', '{"a":3,"b":{"x":"1","x":"2","y":"z"}}', ' {"a":4} ', '{"a":1} x', '[{"a":1}]', '"a"', "{'a':1}", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    doc = J.parse(F.col("v"))
    got = df.select(J.is_json_object(F.col("v")), J.integer_field(doc, "$.a"), J.top_level_string_map(F.col("v"), doc, "b")).collect()
    assert [r[0] for r in got] == [True, True, True, False, False, False, False, False]
    assert [r[1] for r in got[:3]] == [2, 3, 4]
    assert got[1][2] == {"x": "2", "y": "z"}
