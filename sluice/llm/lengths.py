"""Token counts of a corpus for every context limit, from one exact length histogram.

Documents are aggregated by their encoded length first, so everything after the
encoding works on a table with one row per group and length.  Sums from the long end
then answer, for each length taken as a context limit: how many documents fit, which
share that is (hence every quantile), how many tokens there are in all, and how many
stay when longer documents are cut at the limit.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.flat import slices
from sluice.llm.frames import add_columns, documents, stored

#: Lengths are summed within ranges of this many tokens and then over the ranges.
RANGE = 4096


#: How the rank file's vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space as the pattern takes it, in runs too long for its matcher.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{%d,}" % 4096)


def count_tokens(encoding, text: str) -> int:
    """Number of tokens of a text; long runs of white space are cut out where the pattern cuts them.

    Such a run is one piece, but for its last character if a word follows.
    """
    total = at = 0
    for run in LONG_SPACE.finditer(text):
        stop = run.end() if run.end() == len(text) else run.end() - 1
        total += len(encoding.encode_ordinary(text[at : run.start()])) + len(encoding._encode_single_piece(text[run.start() : stop]))
        at = stop
    return total + len(encoding.encode_ordinary(text[at:]))


def token_counts(df: DataFrame, ranks_path: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text (null and empty: 0).

    ``ranks_path`` is a tiktoken rank file; strings of special tokens count as text.
    """
    with open(ranks_path, "rb") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())
    memory: dict = {}

    def compute(batch: pa.RecordBatch):
        if not memory:
            import tiktoken

            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, shared.value.splitlines())}
            memory["encoding"] = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        column = batch.column(text).fill_null("")
        for a, b in slices(np.asarray(pc.binary_length(column)), 500_000):
            found = [count_tokens(memory["encoding"], t) for t in column.slice(a, b - a).to_pylist()]
            yield batch.slice(a, b - a), [pa.array(found, pa.int64())]

    return add_columns(df, f"`{name}` bigint", compute)


def limit_table(counts: DataFrame, group: str, length: str = "n_tokens") -> DataFrame:
    """One row per group and length that occurs, with the totals at that length as the limit.

    ``documents`` have exactly this length and ``documents_within`` at most; ``quantile``
    is the latter's share.  ``tokens`` is the group's total, ``tokens_within_limit`` what is
    left of it when longer documents are cut.  A null group is a group; an empty table gives
    no rows.
    """
    histogram = counts.groupBy(F.col(group), F.col(length).alias("limit")).agg(F.count("*").alias("documents"))
    histogram = stored(histogram, "length-histogram")
    histogram = histogram.withColumn("range", F.floor(F.col("limit") / RANGE))
    inside = Window.partitionBy(group, "range").orderBy(F.desc("limit"))
    here = histogram.select(
        "*",
        F.sum("documents").over(inside).alias("longer_here"),
        F.sum(F.col("documents") * F.col("limit")).over(inside).alias("tokens_here"),
    )
    # One row per range: as many as the longest document has times 4,096 tokens.
    after = Window.partitionBy(group).orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    ranges = (
        histogram.groupBy(group, "range")
        .agg(F.sum("documents").alias("n"), F.sum(F.col("documents") * F.col("limit")).alias("t"))
        .select(
            F.col(group).alias("group_"),
            F.col("range").alias("range_"),
            F.coalesce(F.sum("n").over(after), F.lit(0)).alias("n_after"),
            F.coalesce(F.sum("t").over(after), F.lit(0)).alias("t_after"),
            F.sum("n").over(whole).alias("n_all"),
            F.sum("t").over(whole).alias("tokens"),
        )
    )
    joined = here.join(ranges, F.col(group).eqNullSafe(F.col("group_")) & (F.col("range") == F.col("range_")))
    at_least = F.col("n_after") + F.col("longer_here")
    return joined.select(
        group,
        "limit",
        "documents",
        (F.col("n_all") - at_least + F.col("documents")).alias("documents_within"),
        ((F.col("n_all") - at_least + F.col("documents")) / F.col("n_all")).alias("quantile"),
        "tokens",
        (F.col("tokens") - (F.col("t_after") + F.col("tokens_here")) + at_least * F.col("limit")).alias("tokens_within_limit"),
    )


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, quantiles and truncated totals for every context limit, by language."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return limit_table(token_counts(documents(spark, folder, "lang", "text"), path), "lang")
