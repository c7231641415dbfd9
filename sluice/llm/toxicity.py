"""Toxicity scores from the highest-scoring passages of a text.

Training compares how many toxic and clean documents hold each term (a word, or the
beginning of one, so that inflected forms count together) as log-odds with a Dirichlet
prior.  A text is then a sequence of token scores: the terms that mark toxic documents
weigh in with their log-odds, every other token costs a little.  One linear scan finds
all maximal-scoring passages.  Extreme-value statistics say how unlikely passages of
such scores are in a clean text of that length, and the labels turn this into a
probability.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import add_columns, documents
from sluice.llm.labels import fold, training_rows

WORD = re.compile(r"[^\W\d_]+")
#: Term lengths that stand for the beginnings of words.
STEMS = range(4, 9)
#: Labelled documents to learn from at most.
TRAINING_ROWS = 15_000
#: Weight of the prior, in documents of each class.
PRIOR = 20.0
#: Standard deviations by which a term's log-odds must exceed zero.
SIGNIFICANT = 3.5
#: What a token outside the lexicon costs.
DRIFT = 0.02


@dataclass(frozen=True)
class Model:
    """The lexicon of toxic terms and the calibration; its size follows from the bounded sample."""

    scores: dict[str, float]
    rate: float
    weight: float
    bias: float

    @property
    def heads(self) -> frozenset[str]:
        return frozenset(term[: STEMS.start] for term in self.scores)


def term_log_odds(training: DataFrame) -> dict[str, float]:
    """Terms found significantly more often in toxic documents, with their log-odds."""
    words = training.select(
        "label", F.explode(F.array_distinct(F.expr(r"regexp_extract_all(lower(text), '\\p{L}{3,}', 0)"))).alias("word")
    )
    counts = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).where("toxic > 0 or length(word) > 3")
    stems = F.array(F.concat("word", F.lit("$")), *[F.when(F.length("word") >= k, F.substring("word", 1, k)) for k in STEMS])
    terms = (
        counts.select(F.explode(F.array_compact(stems)).alias("term"), "toxic", "n")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    )
    toxic, total = training.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = toxic or 0, total - (toxic or 0)
    if not toxic or not clean:
        return {}
    prior = F.col("n") / total * PRIOR
    log_odds = F.log((F.col("toxic") + prior) / (toxic + PRIOR)) - F.log((F.col("n") - F.col("toxic") + prior) / (clean + PRIOR))
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("n") - F.col("toxic") + prior))
    found = terms.where("toxic >= 3").select("term", log_odds.alias("score"), (log_odds / error).alias("z"))
    # Half of the term's documents at least must be toxic ones, after evening out the classes.
    rows = found.where((F.col("z") > SIGNIFICANT) & (F.col("score") > math.log(8))).collect()
    return {r.term: r.score for r in rows}


def token_scores(scores: dict[str, float], heads: frozenset[str], text: str) -> tuple[list[tuple[int, float]], int]:
    """Places and scores of the tokens in the lexicon, and the number of tokens."""
    words = WORD.findall(text.lower())
    size = STEMS.start
    hits = []
    for place, word in [(i, w) for i, w in enumerate(words) if w[:size] in heads or w + "$" in heads]:
        found = [scores[t] for t in (word + "$", *(word[:k] for k in STEMS)) if t in scores]
        if found:
            hits.append((place, max(found)))
    return hits, len(words)


def maximal_segments(hits: list[tuple[int, float]], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages as (first token, last token, score), in order.

    Tokens between hits cost ``drift`` each.  The scan keeps, for each open passage, the
    running total before and after it, and joins passages when the total before an earlier
    one is lower and its total after is lower too.  Each also keeps the last one before it
    with a lower total before, so no search passes the same passages again and the time
    grows with the number of hits.
    """
    open_: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in hits:
        total -= drift * (place - last - 1)
        start, before = place, total
        total += score
        last = place
        lower = len(open_) - 1
        while True:
            while lower >= 0 and open_[lower][2] >= before:
                lower = open_[lower][4]
            if lower < 0 or open_[lower][3] >= total:
                break
            joined = lower
            start, _, before, _, lower = open_[joined]
            del open_[joined:]
        open_.append((start, place, before, total, lower))
    return [(a, b, after - before) for a, b, before, after, _ in open_]


def evidence(scores: list[float], tokens: int, rate: float) -> float:
    """Minus the log-probability that a clean text of this length has passages this good.

    The sum statistic for the r best passages of a sequence whose single passages follow an
    extreme-value law; the r with the strongest evidence counts.
    """
    if not scores:
        return -math.log(tokens + 1.0)
    best, total = -math.inf, 0.0
    for r, score in enumerate(sorted(scores, reverse=True), 1):
        total += rate * score - math.log(tokens + 1.0)
        more = (r - 1) * math.log(max(total, 1.0)) - math.lgamma(r + 1) - math.lgamma(r)
        if total - more <= best:
            break
        best = total - more
    return best


def null_rate(scores: dict[str, float], hit_share: float) -> float:
    """The decay of passage scores in clean text: the positive root of E[exp(rate * score)] = 1."""
    step = float(np.median(list(scores.values()))) if scores else 1.0
    low, high = 1e-6, 50.0
    for _ in range(80):
        rate = (low + high) / 2
        grown = hit_share * math.exp(min(rate * step, 600)) + (1 - hit_share) * math.exp(-rate * DRIFT)
        low, high = (low, rate) if grown > 1 else (rate, high)
    return low


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Weight and bias of a one-variable logistic regression with a little shrinkage."""
    if not len(x) or y.min() == y.max():
        return 1.0, 0.0
    features, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (p - y) + 0.1 * beta * [1, 0]
        curve = (features * (p * (1 - p))[:, None]).T @ features + np.diag([0.1, 1e-6])
        step = np.linalg.solve(curve, slope)
        beta = beta - np.clip(step, -2, 2)
    return max(float(beta[0]), 1e-3), float(beta[1])


def fit(training: DataFrame) -> Model:
    """Learn from rows of ``text`` and ``label`` (1: toxic)."""
    training = training.cache()
    scores = term_log_odds(training)
    raw = Model(scores, 1.0, 1.0, 0.0)
    found = with_passages(training, raw, "passages").selectExpr(
        "label", "passages.n_tokens n", "passages.n_hits h", "transform(passages.found, x -> x.score) s"
    ).collect()
    training.unpersist()
    clean = [r for r in found if not r.label]
    rate = null_rate(scores, (1 + sum(r.h for r in clean)) / (1 + sum(r.n for r in clean)))
    x = np.array([evidence(r.s, r.n, rate) for r in found])
    weight, bias = logistic(x, np.array([r.label for r in found], float))
    return Model(scores, rate, weight, bias)


PASSAGES = "struct<n_tokens: bigint, n_hits: bigint, probability: double, found: array<struct<first: int, last: int, score: double>>>"


def with_passages(df: DataFrame, model: Model, name: str, text: str = "text") -> DataFrame:
    """Add each text's toxic passages (token places and scores) and the probability that it is toxic.

    Null and empty texts have no passage and the lowest evidence.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct(
        [("n_tokens", pa.int64()), ("n_hits", pa.int64()), ("probability", pa.float64()),
         ("found", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())])))]
    )

    def compute(batch: pa.RecordBatch):
        model = shared.value
        heads = model.heads
        out = []
        for value in batch.column(text):
            hits, tokens = token_scores(model.scores, heads, value.as_py() or "")
            segments = maximal_segments(hits)
            z = model.weight * evidence([s for _, _, s in segments], tokens, model.rate) + model.bias
            found = [{"first": a, "last": b, "score": s} for a, b, s in segments]
            out.append({"n_tokens": tokens, "n_hits": len(hits), "probability": 1 / (1 + math.exp(-max(-30, min(30, z)))), "found": found})
        yield batch, [pa.array(out, kind)]

    return add_columns(df, f"`{name}` {PASSAGES}", compute)


#: One document in so many is held out from learning.
FOLDS, HELD_OUT = 3, 1
#: Documents with this probability or more count as toxic.
TOXIC = 0.7


def corpus_model(spark: SparkSession, docs: DataFrame, folder: str) -> Model:
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return fit(training_rows(docs, labels, "toxic", fold("doc_id", FOLDS) != HELD_OUT, TRAINING_ROWS))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learned from the labels outside the held-out fold."""
    docs = documents(spark, folder)
    scored = with_passages(docs, corpus_model(spark, docs, folder), "toxicity")
    score = F.col("toxicity.probability")
    return scored.select(
        "doc_id",
        F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        score.alias("score"),
        (score >= TOXIC).cast("int").alias("predicted"),
    )


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are not toxic, columns unchanged."""
    scored = with_passages(docs, corpus_model(spark, docs, folder), "toxicity__")
    return scored.where(F.col("toxicity__.probability") < TOXIC).drop("toxicity__")
