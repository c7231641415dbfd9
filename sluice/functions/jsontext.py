"""JSON text expressions: object test, typed field binding and encoding.

Messages are JSON text.  A message counts as an object only when its whole text
is one JSON object with nothing but white space around it.  Fields are bound by
name with their JSON type checked: a string field takes only JSON strings, an
integer field only JSON integers, and anything else (missing, null, another
type) gives null; numbers written as text are never converted.  Parsing uses
Spark's variant type, which stays inside the JVM.  Of repeated keys in one object
the last counts.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_END = "~sluice-end~"


def parse(text: Column) -> Column:
    """The text parsed as a variant, or null when it does not start with valid JSON.

    Variants refuse objects with repeated keys unless the session allows them, so this
    turns that setting on for the active session.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


def is_json_object(text: Column, parsed: Column | None = None) -> Column:
    """True when ``text`` is exactly one JSON object, white space around it allowed.

    Spark's parser stops after the first complete value, so the text is also
    parsed as the head of an array whose tail we control: any text after the
    object breaks that array or shortens it.  ``parsed`` may pass in the text's
    variant when the caller has it already.
    """
    parsed = parse(text) if parsed is None else parsed
    probe = parse(F.concat(F.lit("["), text, F.lit(',"' + _END + '"]')))
    return F.coalesce(
        F.schema_of_variant(parsed).startswith("OBJECT")
        & (F.schema_of_variant(probe).startswith("ARRAY"))
        & (F.try_variant_get(probe, "$[1]", "string") == F.lit(_END))
        & F.try_variant_get(probe, "$[2]", "string").isNull(),
        F.lit(False),
    )


def json_type(parsed: Column, path: str) -> Column:
    """Spark's name for the JSON type at ``path``: STRING, BIGINT, OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))


def string_field(parsed: Column, path: str) -> Column:
    """The string at ``path`` when it is a JSON string, else null."""
    return F.when(json_type(parsed, path) == "STRING", F.try_variant_get(parsed, path, "string"))


def integer_field(parsed: Column, path: str) -> Column:
    """The integer at ``path`` when it is a JSON integer that fits 64 bits, else null."""
    return F.when(json_type(parsed, path).isin(_INTEGRAL), F.try_variant_get(parsed, path, "bigint"))


def string_map_field(parsed: Column, path: str) -> Column:
    """The object at ``path`` as ``map<string,string>`` when all its values are strings."""
    kind = json_type(parsed, path)
    as_map = F.try_variant_get(parsed, path, "map<string,variant>")
    all_strings = F.forall(F.map_values(as_map), lambda v: F.schema_of_variant(v) == "STRING")
    return F.when(
        kind.startswith("OBJECT") & all_strings, F.try_variant_get(parsed, path, "map<string,string>")
    )


def top_level_string_map(text: Column, parsed: Column, name: str) -> Column:
    """Top-level object field ``name`` as ``map<string,string>``, keys in the sender's order.

    The variant check makes sure it is an object of strings; the map itself is
    read from the text by ``from_json``, which keeps the original key order but also
    repeated keys; an object that has any is taken from the variant.
    """
    checked = string_map_field(parsed, f"$.{name}")
    bound = F.from_json(text, f"`{name}` map<string,string>")[name]
    keys = F.map_keys(bound)
    return F.when(checked.isNotNull(), F.when(F.size(keys) == F.size(F.array_distinct(keys)), bound).otherwise(checked))
