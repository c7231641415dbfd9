"""Running a function over the Arrow batches of a DataFrame, and tables shared by the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from sluice.session import new_run_dir


def fields(ddl: str) -> list[StructField]:
    return list(_parse_datatype_string(ddl).fields)


def add_columns(
    df: DataFrame, ddl: str, compute: Callable[[pa.RecordBatch], Iterator[tuple[pa.RecordBatch, list]]]
) -> DataFrame:
    """Append the columns ``ddl`` names, computed batch by batch.

    ``compute`` gives, for a batch, slices of it with one array per new column.  A
    column of the same name that ``df`` already has is replaced.
    """
    new = fields(ddl)
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, arrays in compute(batch):
                columns = [part.column(f.name) for f in kept] + [pa.array(a) if not isinstance(a, pa.Array) else a for a in arrays]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + [f.name for f in new])

    return df.mapInArrow(run, StructType(kept + new))


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select(*(columns or ("doc_id", "text")))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's checkpoint folder and read it back.

    Later steps then start from files that all executors share, so a lost executor
    costs no recomputation.  The files go when the application ends.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sha256_hex(column) -> F.Column:
    return F.sha2(F.encode(column, "UTF-8"), 256)
