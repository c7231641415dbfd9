"""Tables per item class against types found in plain Python."""

import json
import os
import tempfile
from collections import defaultdict

from conftest import data_root

from sluice.plans import class_tables, service
from sluice.sources.tables import read_table

# Made-up items: repeated names, names that differ in case or hold marks, numbers at the limits.
ITEMS = [
    '{"id":1,"Id":"x","a b.`c`":true,"n":1,"request":null,"big":9223372036854775807,"z":{"q":[1,2]}}',
    '{"id":2,"id":3,"n":2.5,"a b.`c`":false,"big":9223372036854775808,"z":"text","e":1e3}',
    '{"id":null,"n":"7","e":1.0,"":5}', '{}', "[1]", "null", None, "5",
]


def expected_columns(items):
    tables, rows = defaultdict(lambda: defaultdict(list)), defaultdict(int)
    for table, item in items:
        try:
            value = json.loads(item or "")
        except ValueError:
            continue
        if isinstance(value, dict):
            rows[table] += 1
            for name, v in value.items():
                tables[table][name] += [] if v is None else [v]
    found = set()
    for table, columns in tables.items():
        for name, values in columns.items():
            whole = all(type(v) is int and -(2**63) <= v < 2**63 for v in values)
            kind = "bigint" if whole else "double" if all(type(v) in (int, float) for v in values) else None
            kind = kind or ("boolean" if all(type(v) is bool for v in values) else "string")
            found.add((table, name, kind if values else "string", rows[table], len(values)))
    return found


def test_columns_of_made_up_items(spark):
    rows = [(i, 0, "shop", 1000 * i, "/u", c, 5, "u", "l", item) for i, item in enumerate(ITEMS) for c in ("app.GoodsModel", "app.Odd/Name")]
    rows.append((99, 0, "sns", 0, "/u", "app.Bare", 5, "u", "l", "{}"))
    kinds = "seq long, item_pos int, route string, time long, url string, class_name string, ip long, user_id string, login string, item string"
    items = spark.createDataFrame(rows, kinds)
    written = class_tables.write_class_tables(class_tables.item_objects(items), tempfile.mkdtemp(prefix="classes-") + "/tables")
    found = class_tables.filled_columns(spark, written).collect()
    named = service.item_tables(items).select("table_name", "item").collect()
    assert {tuple(r) for r in found} == expected_columns(named)
    with class_tables.exact_names(spark):
        goods = spark.read.parquet(written["dwd_shop_goods_model"][0]).collect()
    assert {(r["_request"].time, r["id"], r["n"], r["Id"]) for r in goods} == {
        (0, 1, "1", "x"), (1000, 3, "2.5", None), (2000, None, "7", None), (3000, None, None, None)
    }
    assert spark.read.parquet(written["sns_shop_bare"][0]).count() == 1


def test_columns_of_the_service_log(spark):
    folder = os.path.join(data_root(), "odd")
    items = service.item_tables(service.service_items(read_table(spark, folder, "service_log")))
    found = class_tables.service_class_tables(spark, folder).collect()
    assert {tuple(r) for r in found} == expected_columns(items.select("table_name", "item").collect()) and found
