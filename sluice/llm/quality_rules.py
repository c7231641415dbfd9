"""Quality rules whose thresholds follow the corpus, by language and source.

Each document gets counts of its words, symbols, repeated lines and repeated word runs.
Quantile sketches of the rates are taken for every language and source and merged for
every language; a source's thresholds lie between its own and its language's, nearer to its
own the more documents it has, so no single document switches them.  A document is kept if it
passes the fixed base rules and none of its rates lies far outside its group's usual
range.  Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import documents, stored

#: Rates that are judged, with the distance beyond the usual range that is always allowed.
RATES = {"symbol_rate": 0.05, "repeated_rate": 0.15, "repeated_line_rate": 0.02, "word_length": 2.0}
#: Widths of the middle half by which a rate may lie above its upper quartile (below its lower one).
SPREADS = 4.0
#: Documents of its language that count beside a source's own for its thresholds.
SHARED_DOCUMENTS = 200
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word runs that the list has twice or more."""

    def covered(places: Column) -> Column:
        step = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(step, F.lit(0), lambda total, s: total + s)

    def places(runs: Column) -> Column:
        same = lambda x, i: x["run"] == F.get(runs, i)["run"]
        kept = F.filter(runs, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))
        return given(F.array_sort(F.transform(kept, lambda x: x["place"])), covered)

    runs = given(
        words,
        lambda w: F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("run"), i.alias("place")),
        ),
    )
    return F.when(F.size(words) >= 3, given(F.array_sort(runs), places)).otherwise(0)


def with_counts(df: DataFrame) -> DataFrame:
    """Replace ``text`` by its counts, taken over the whole text; null and empty texts have none."""
    text = F.coalesce("text", F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), repeated_words(words).cast("long").alias("n_repeat_words"))

    def lines(found: Column) -> Column:
        return F.struct(F.size(found).alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"))

    without = lambda marks: F.length(F.translate(text, marks, ""))
    return df.select(
        *[c for c in df.columns if c != "text"],
        given(F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != ""), counts).alias("words"),
        given(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]")), lines).alias("lines"),
        without(SPACE).cast("long").alias("word_chars"),
        (F.length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
    ).select("*", "words.*", "lines.*").drop("words", "lines")


def thresholds(rated: DataFrame) -> DataFrame:
    """For every language and source, the least and greatest rate of each kind that passes."""
    sketches = rated.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATES]
    )
    sketches = stored(sketches, "quality-sketches")  # one row per language and source
    merged = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(r).alias(f"{r}_all") for r in RATES])
    columns = []
    for rate, allowed in RATES.items():
        own, shared = ([F.kll_sketch_get_quantile_double(s, F.lit(q)) for q in (0.25, 0.75)] for s in (rate, f"{rate}_all"))
        weight = F.col("n") / (F.col("n") + SHARED_DOCUMENTS)
        low, high = (o * weight + s * (1 - weight) for o, s in zip(own, shared))
        columns += [
            (low - (high - low) * SPREADS - allowed).alias(f"{rate}_least"),
            (high + (high - low) * SPREADS + allowed).alias(f"{rate}_most"),
        ]
    return sketches.join(merged, "lang").select("lang", "source", *columns)


def judged(df: DataFrame) -> DataFrame:
    """Counts and verdict for ``doc_id``, ``text``, ``lang`` and ``source``.

    Documents without a language or source form groups of their own.
    """
    name = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(c)
    counted = with_counts(df.select("doc_id", "text", name("lang"), name("source")))
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    counted = counted.select(
        "*",
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        (F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))).alias("symbol_rate"),
        per_word("n_repeat_words").alias("repeated_rate"),
        per_word("n_dup_lines").alias("repeated_line_rate"),
        per_word("word_chars").alias("word_length"),
    )
    counted = stored(counted, "quality-counts")
    usual = F.lit(True)
    for rate in RATES:
        usual &= F.col(rate).between(F.col(f"{rate}_least"), F.col(f"{rate}_most"))
    joined = counted.join(thresholds(counted.where(~F.col("base_failed"))), ["lang", "source"], "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, whether it fails the base rules, and whether it is kept."""
    found = judged(documents(spark, folder, "doc_id", "text", "lang", "source"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *RATES,
    )
