"""Conform a table's column types to a warehouse file profile before landing.

One ``select`` of casts derived from the schema:

* ``parquet`` profile: byte, short and int widen to bigint;
* ``avro`` profile: byte, short and int become int;
* both: dates become epoch milliseconds (bigint), fixed and varying chars become
  string, maps become ``map<string,string>``; nested structs are left as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SMALL_INTEGERS = (T.ByteType, T.ShortType, T.IntegerType)


def _conformed(column: Column, data_type: T.DataType, profile: str) -> Column:
    if isinstance(data_type, _SMALL_INTEGERS):
        return column.cast("bigint" if profile == "parquet" else "int")
    if isinstance(data_type, T.DateType):
        return F.unix_date(column).cast("bigint") * F.lit(86_400_000)
    if isinstance(data_type, (T.CharType, T.VarcharType)):
        return column.cast("string")
    if isinstance(data_type, T.MapType):
        return column.cast("map<string,string>")
    return column


def conform(df: DataFrame, profile: str = "parquet") -> DataFrame:
    """``df`` with every column cast to the ``profile``'s warehouse type."""
    if profile not in ("parquet", "avro"):
        raise ValueError(f"unknown profile {profile!r}")
    return df.select(
        *[_conformed(F.col(f"`{f.name}`"), f.dataType, profile).alias(f.name) for f in df.schema.fields]
    )
