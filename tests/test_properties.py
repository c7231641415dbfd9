"""Randomised checks of the parsing rules against plain-Python statements of them.

Each property builds one DataFrame of generated strings (fixed seed) and compares
every row with the Python answer.
"""

import random

from pyspark.sql import functions as F

from sluice.functions.network import ip_to_long
from sluice.functions.requests import add_request_params
from sluice.functions.text import split_fields, snake_case
from sluice.plans.service import element_type

ROWS = 3000


def java_split(text, delimiter):
    if text == "":
        return [""]
    pieces = text.split(delimiter)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def strings(alphabet, rng, longest=12):
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, longest))) for _ in range(ROWS)]


def test_split_fields_property(spark):
    rng = random.Random(1)
    values = strings("aQ Q=b", rng)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(split_fields(F.col("v"), "Q")).collect()]
    assert got == [java_split(v, "Q") for v in values]


def brute_ip(text):
    parts = java_split(text, ".")
    if len(parts) != 4:
        return 0
    values = []
    for part in parts:
        body = part[1:] if part[:1] in "+-" else part
        if not body.isdigit() or not body.isascii():
            return None
        values.append(int(part))
    return (values[0] << 24) | (values[1] << 16) | (values[2] << 8) | values[3]


def test_ip_to_long_property(spark):
    rng = random.Random(2)
    values = strings("0123456789..a-", rng, 16)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(ip_to_long(F.col("v"))).collect()]
    expected = []
    for v in values:
        value = brute_ip(v)
        expected.append(value if value is None or -(2**63) <= value < 2**63 else None)
    assert got == expected


def brute_params(url, body):
    at = url.find("?")
    parts = ([url[at + 1:]] if at > 0 else []) + ([body] if body != "-" else [])
    params = {}
    for part in parts:
        for segment in java_split(part, "&"):
            pieces = java_split(segment, "=")
            if not pieces:
                return None
            params.pop(pieces[0], None)
            params[pieces[0]] = pieces[1] if len(pieces) > 1 else ""
    return params


def test_request_params_property(spark):
    rng = random.Random(3)
    urls = ["/p" + s if rng.random() < 0.8 else s for s in strings("a=&?b", rng)]
    bodies = [s if rng.random() < 0.7 else "-" for s in strings("a=&b", rng, 8)]
    df = spark.createDataFrame(list(zip(urls, bodies)), "u string, b string")
    got = [(r["params"], r["bad"]) for r in add_request_params(df, "u", "b", "params", "bad").collect()]
    expected = [(brute_params(u, b), brute_params(u, b) is None) for u, b in zip(urls, bodies)]
    assert got == expected


def test_snake_case_and_element_type_property(spark):
    import re

    rng = random.Random(4)
    values = strings("aB.<>xY1", rng)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    is_list, class_name = element_type(F.col("v"))
    got = df.select(snake_case(F.col("v")), is_list, class_name).collect()
    for v, row in zip(values, got):
        assert row[0] == re.sub(r"([a-z])(?=[A-Z])", r"\1_", v).lower()
        listed = v.endswith(">")
        assert row[1] == listed
        start = v.find("<") + 1
        assert row[2] == (v[start:len(v) - 1] if listed else v)
