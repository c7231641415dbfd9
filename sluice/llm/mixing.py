"""Mixing the sources of a corpus to target weights, by systematic sampling.

Every source gets a target number of words, and each of its documents the same expected
number of copies, the target over the source's words.  The documents of a source stand in
the order of their sizes, so their expected copies add up to evenly spaced marks on a line.
One random offset a source shifts its line, and a document is taken once for every integer
that its stretch of the line crosses.  Neighbours have like sizes, so what one document gets
too much the next gets too little, and the words taken differ from the target by about one
long document.  Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.frames import documents, stored

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and copies of a document at most.
SHARE, MOST_COPIES = 1.5, 2
#: Expected copies are counted in units of 2**-24, so that sums over a source are exact.
UNIT_BITS = 24


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]++")), F.lit(0)).cast("long")


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Rows numbered from 0 in a global order that no single task has to hold.

    A sort over all tasks gives every row its task and its place in it; the tasks' row
    counts, one number each, tell how many rows come before.
    """
    laid = stored(df.orderBy(*order).withColumn(name, F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(name, 33)
    parts = laid.groupBy(part.alias("part_of_order")).agg(F.count("*").alias("rows_of_part"))
    earlier = Window.orderBy("part_of_order").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part_of_order", F.coalesce(F.sum("rows_of_part").over(earlier), F.lit(0)).alias("rows_before"))
    place = F.col(name).bitwiseAND((1 << 33) - 1) + F.col("rows_before")
    return laid.join(F.broadcast(parts), part == F.col("part_of_order")).select(*df.columns, place.alias(name))


def targets(sources: DataFrame, share: float, most: int) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    A target stops at ``most`` times the source's size; what is cut off goes to the others
    by weight, until no target is above its limit.
    """
    most_words = F.col("source_size") * most
    total = sources.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weight")).first()
    budget = share * (total["words"] or 0)
    level, full = budget / (total["weight"] or 1), 0
    while True:
        above = most_words <= F.col("weight") * level
        now = sources.agg(
            F.count_if(above).alias("full"), F.sum(F.when(above, most_words)).alias("words"), F.sum(F.when(~above, F.col("weight"))).alias("weight")
        ).first()
        if now["full"] == full or not now["weight"]:
            break
        level, full = (budget - now["words"]) / now["weight"], now["full"]
    return sources.withColumn("target", F.least(most_words.cast("double"), F.col("weight") * F.lit(float(level))))


def with_copies(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES, seed: int = 0
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, how often the mix has the document.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Texts are only counted, so that the sort
    needn't move them; columns with the names of the new ones are replaced, all others are kept.
    Null and empty texts have no words and take none.  Documents without a source form one
    source, the last.  Repeated rows are documents of their own.  The same documents and seed
    always give the same mix.
    """
    left_out = ("text", "size", "source_size", "target", "copies")
    rows = docs.select(F.struct(*[c for c in docs.columns if c.lower() not in left_out]).alias("row"), word_count(F.col("text")).alias("size"))
    rows = stored(rows, "sized")
    source = F.col("row.source")
    order = [source.asc_nulls_last(), F.col("size"), F.xxhash64("row.doc_id", F.lit(seed)), F.col("row.doc_id")]
    placed = numbered(rows, order, "place")

    sources = placed.groupBy(source.alias("source")).agg(F.sum("size").alias("source_size"), F.min("place").alias("first_place"))
    sources = numbered(sources, [F.col("source").asc_nulls_last()], "turn")
    weight = F.get(F.array(*[F.lit(w) for w in weights]), F.pmod("turn", F.lit(len(weights))).cast("int"))
    sources = stored(targets(sources.withColumn("weight", weight), share, most), "mixing-targets")

    one = 1 << UNIT_BITS
    sources = sources.select(
        F.col("source").alias("name"), "source_size", "target", "first_place",
        F.coalesce(F.round(F.try_divide("target", "source_size") * one), F.lit(0)).cast("long").alias("expected"),
        F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(one)).alias("offset"),
    )
    joined = placed.join(sources, source.eqNullSafe(F.col("name")))
    start = (F.col("place") - F.col("first_place")) * F.col("expected") + F.col("offset")
    copies = F.shiftright(start + F.col("expected"), UNIT_BITS) - F.shiftright(start, UNIT_BITS)
    return joined.select("row.*", "size", "source_size", "target", copies.alias("copies"))


def mixture(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    taken = with_copies(docs.select("doc_id", "text", "source", F.struct("*").alias("document")), **options)
    return taken.where(F.col("copies") > 0).select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    docs = documents(spark, folder, "doc_id", "text", "source")
    found = with_copies(docs)
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
