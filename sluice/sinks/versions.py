"""Partitioned tables whose partitions are replaced as a whole, all at once.

Each replacement writes the new files beside the old ones, in a ``version`` folder within
the partition, and then one small file that lists the partitions it replaced.  That file is
the commit: readers take each partition's newest listed version, so they see all of a
replacement or nothing.  Partitions without changes aren't touched.  Repeating a version
that wasn't finished overwrites what it left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_FILE = 1_000_000


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], version: int) -> None:
    """Make the rows of ``df`` the whole content of every partition that it has rows for.

    ``df`` is read twice, so it should be a stored table.  Each partition is written by one
    task for every ``ROWS_PER_FILE`` rows; many small partitions are spread over all tasks.
    """
    spark = df.sparkSession
    sizes = df.groupBy(*partition_by).agg(F.count("*").alias("_rows"))
    first = next(c for c in df.columns if c not in partition_by)
    part = F.pmod(F.xxhash64(first), F.floor(F.col("_rows") / ROWS_PER_FILE) + 1)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.join(sizes, list(partition_by)).repartition(tasks, *partition_by, part)
    writer = rows.select(*df.columns, F.lit(version).cast("bigint").alias("version")).write.mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
    writer.partitionBy(*partition_by, "version").parquet(f"{path}/data")
    sizes.select(*partition_by).coalesce(1).write.mode("overwrite").parquet(f"{path}/commits/version={version}")


def read_current(spark: SparkSession, path: str, schema: str, partition_by: Sequence[str], before: int | None = None) -> DataFrame:
    """The newest version of every partition; with ``before``, as it was before that version."""
    partitions = ", ".join(f"{c} string" for c in partition_by)
    commits = spark.read.schema(f"{partitions}, version bigint").parquet(f"{path}/commits")
    if before is not None:
        commits = commits.where(F.col("version") < before)
    newest = commits.groupBy(*partition_by).agg(F.max("version").alias("version"))
    table = spark.read.schema(f"{schema}, {partitions}, version bigint").parquet(f"{path}/data")
    return table.join(newest, [*partition_by, "version"], "left_semi").drop("version")
