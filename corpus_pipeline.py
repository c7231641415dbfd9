"""From raw documents to token ids: the corpus operators as one pipeline.

Each stage takes all that the one before it kept, as a Parquet table, and returns the
columns of ``documents``; the last adds ``tokens`` and ``decoded``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import bpe, decontaminate, near_duplicates, private_data, toxicity
from sluice.llm.frames import stored

STAGES = [
    ("toxicity", toxicity.without_toxic),
    ("near_duplicates", near_duplicates.without_copies),
    ("decontamination", decontaminate.without_benchmark),
    ("private_data", private_data.without_private_data),
    ("tokens", bpe.tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
