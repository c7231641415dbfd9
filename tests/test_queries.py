"""Queries without reference SQL, checked against brute-force Python or exact round trips."""

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_root, rows
from sluice.plans import access, dictionary, pairs, service, text


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def java_split(text, delimiter):
    """Python form of the splitting rule: split, then drop trailing empty pieces."""
    pieces = text.split(delimiter)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces if text != "" else [""]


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


def test_access_log_clean_requestattr_matches_brute_force(spark, folder):
    clean = access.access_log_clean(spark, folder)
    lines = {r["seq"]: r["line"] for r in spark.read.parquet(f"{folder}/access_log.parquet").collect()}
    for r in clean.collect():
        fields = java_split(lines[r["seq"]], "Q")
        assert len(fields) == 12
        assert r["requestAttr"] == brute_params(r["requestURL"], fields[6])
        assert (r["status"], r["refer"], r["agent"], r["userId"], r["loginName"]) == (
            fields[4], fields[7], fields[8], fields[10], fields[11])


def test_every_access_line_is_clean_or_rejected_once(spark, folder):
    clean = {r[0] for r in access.access_log_clean(spark, folder).select("seq").collect()}
    rejected = {r[0] for r in access.access_log_rejects(spark, folder).select("seq").collect()}
    total = spark.read.parquet(f"{folder}/access_log.parquet").count()
    assert not clean & rejected and len(clean) + len(rejected) == total


def test_warehouse_landing_keeps_every_clean_record(spark, folder):
    landed = access.access_log_to_warehouse(spark, folder)
    clean = access.access_log_clean(spark, folder)
    assert landed.count() == clean.count()
    bad = landed.where(~F.col("table_name").isin("dwd_shop_access_model", "sns_shop_access_model"))
    assert bad.count() == 0


def test_approximate_users_within_bounds(spark, folder):
    exact = {(r["route"], r["hour_start"]): r["users"] for r in access.hourly_site_traffic(spark, folder).collect()}
    approx = {(r["route"], r["hour_start"]): r["users_approx"]
              for r in access.hourly_distinct_users_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for key, users in exact.items():
        assert abs(approx[key] - users) <= max(1, -(-users // 10))
        assert (approx[key] == 0) == (users == 0)


def brute_items(line):
    fields = java_split(line, "Q") if line is not None else []
    if len(fields) != 11:
        return None
    type_text = fields[10]
    is_list = type_text.endswith(">")
    try:
        envelope = json.loads(fields[5])
    except ValueError:
        return None
    if not isinstance(envelope, dict):
        return None
    items = envelope.get("items")
    if is_list:
        return items if isinstance(items, list) else None
    return [items]


def test_payload_explode_matches_python_json(spark, folder):
    got = {}
    for r in service.payload_explode(spark, folder).collect():
        got.setdefault(r["seq"], []).append((r["item_pos"], None if r["item"] is None else json.loads(r["item"])))
    expected = {}
    for r in spark.read.parquet(f"{folder}/service_log.parquet").collect():
        items = brute_items(r["line"])
        if items:
            expected[r["seq"]] = list(enumerate(items))
    assert {k: sorted(v, key=lambda x: x[0]) for k, v in got.items()} == expected


def test_service_items_warehouse_names_tables(spark, folder):
    landed = service.service_items_warehouse(spark, folder)
    items = service.service_log_items(spark, folder)
    assert landed.count() == items.count()
    for r in landed.select("table_name", "class_name").distinct().collect():
        model = r["class_name"].rsplit(".", 1)[-1]
        assert r["table_name"].endswith("_" + re.sub(r"([a-z])(?=[A-Z])", r"\1_", model).lower())


def test_session_cogroup_lists_every_row_once(spark, folder):
    groups = pairs.session_cogroup(spark, folder)
    total = groups.select(F.sum(F.size("left_values") + F.size("right_values"))).first()[0]
    assert total == spark.read.parquet(f"{folder}/pair_streams.parquet").count()


def test_conform_types_widen_integers(spark, folder):
    conformed = service.conform_types(spark, folder)
    types = dict(conformed.dtypes)
    assert types["goodsId"] == "bigint" and types["remainHour"] == "bigint" and types["goodsPrice"] == "double"


def test_token_total_equals_tokenize(spark, folder):
    assert text.token_total(spark, folder).first()["tokens"] == text.tokenize(spark, folder).count()


def test_lookup_variants_agree_on_tables(spark, folder):
    base = rows(dictionary.lookup_asof(spark, folder).collect())
    for variant in [dictionary.lookup_salted, dictionary.lookup_copartitioned, dictionary.lookup_broadcast_keyed]:
        assert rows(variant(spark, folder).collect()) == base


def test_status_sums_in_sql_equal_dataframe_form(spark, folder):
    from sluice.plans import status

    messages = spark.read.parquet(f"{folder}/status_events.parquet")
    assert rows(status.page_sums_sql(messages).collect()) == rows(status.page_sums(messages).collect())


def test_command_line_writes_a_job_result(spark, folder, tmp_path):
    from sluice.__main__ import JOBS, main

    assert "hourly_site_traffic" in JOBS
    out = str(tmp_path / "traffic")
    assert main(["hourly_site_traffic", folder, "--out", out]) == 0
    assert rows(spark.read.parquet(out).collect()) == rows(access.hourly_site_traffic(spark, folder).collect())
