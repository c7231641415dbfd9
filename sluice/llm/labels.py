"""Labelled training rows for the classifiers: one label a document, a bounded sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> F.Column:
    """The document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % folds


def training_rows(docs: DataFrame, labels: DataFrame, label: str, usable: F.Column, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of about ``most`` labelled documents.

    Rows are chosen by a hash of their id, so every run takes the same.  Documents with
    contradicting labels count as 1; null labels and ids are left out, and each text counts once, with the largest label of its documents.
    """
    one = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & usable)
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("int")).alias("label"))
    )
    share = min(1.0, most / max(1, one.count()))
    one = one.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = docs.select("doc_id", "text").join(F.broadcast(one), "doc_id")
    return labelled.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label")).select("doc_id", "text", "label")
