"""Document quality by a vote of the most similar labelled documents.

A text becomes counts of its words, hashed into a fixed number of columns, and of short
patterns: sequences of three character classes (letters, digits, marks, symbols, ...) and
how much of it repeats itself.  A singular value decomposition of the labelled documents
gives a small latent space, in which words that occur together lie together.  Every document is
compared with every labelled vector in blocks of exact cosine products, and the labels
of its nearest neighbours are averaged, weighted by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import flat
from sluice.llm.frames import add_columns, documents
from sluice.llm.labels import fold, training_rows

#: Labelled documents that vote at most; with 48 numbers each they are under 1 MB.
VOTERS = 4_000
DIMENSIONS = 48
NEIGHBOURS = 25

#: Character classes by byte; every byte that isn't listed is a lower-case letter or part of one.
CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r\x0b\x0c",
    b".,;:?'\"()-",
    b"!",
    b"#*$%&",
    b"|<>",
    b"_=/\\@~^+{}[]`",
    bytes(range(9)) + bytes(range(14, 32)) + b"\x7f",
]
N_CLASSES = len(CLASSES) + 1
CLASS_OF = np.zeros(256, np.int64)
for _number, _members in enumerate(CLASSES, 1):
    CLASS_OF[list(_members)] = _number
PATTERNS = N_CLASSES**3
#: Columns that words are hashed into, and their weight beside the patterns.
WORDS, WORDING = 1024, 0.5
COLUMNS = PATTERNS + WORDS + 1
#: Weight of the repetition features beside the pattern shares, whose vector has length 1.
REPETITION = 1.0


def pattern_matrix(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row a text: square roots of its pattern and word shares, then its repeated share; empty: zeros."""
    n = len(at) - 1
    kinds = CLASS_OF[data]
    counts = np.zeros((n, PATTERNS), np.float32)
    if len(data) > 2:
        keys = kinds[:-2] * N_CLASSES**2 + kinds[1:-1] * N_CLASSES + kinds[2:]
        rows = np.repeat(np.arange(n) * PATTERNS, np.diff(at))
        inside = np.ones(len(data), bool)
        for back in (1, 2):
            inside[np.maximum(at[1:] - back, at[:-1])[np.diff(at) > 0]] = False
        inside = inside[:-2]
        counts = np.bincount((keys + rows[:-2])[inside], minlength=n * PATTERNS).reshape(n, PATTERNS).astype(np.float32)
    counts /= np.maximum(counts.sum(1, keepdims=True), 1)
    starts, ends, first = flat.words(data, at, flat.NOT_SPACE)
    words = flat.range_hashes(flat.prefix_sums(data), starts, ends)
    repeated = REPETITION * repeated_share(words, first)
    return np.column_stack([np.sqrt(counts), WORDING * np.sqrt(word_shares(words, first)), repeated]).astype(np.float32)


def word_shares(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Share of each text's words in each hashed column."""
    n = len(first) - 1
    row = np.repeat(np.arange(n), np.diff(first))
    column = (words % np.uint64(WORDS)).astype(np.int64)
    counts = np.bincount(row * WORDS + column, minlength=n * WORDS).reshape(n, WORDS).astype(np.float32)
    return counts / np.maximum(np.diff(first), 1)[:, None]


def repeated_share(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Share of each text's three-word runs that came up earlier in it."""
    runs, run_at = flat.windows(words, first, 3)
    sizes = np.diff(run_at)
    row = np.repeat(np.arange(len(sizes)), sizes)
    keyed = np.sort((flat.mix(runs ^ row.astype(np.uint64)) & np.uint64((1 << 44) - 1)) | (row.astype(np.uint64) << np.uint64(44)))
    again = keyed[1:][keyed[1:] == keyed[:-1]] >> np.uint64(44)
    return np.bincount(again.astype(np.int64), minlength=len(sizes)) / np.maximum(sizes, 1)


@dataclass(frozen=True)
class Voters:
    """The latent space and the labelled vectors in it; bounded by ``VOTERS``."""

    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, patterns: np.ndarray) -> np.ndarray:
        latent = (patterns * self.weights) @ self.basis
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, patterns: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among the nearest labelled documents."""
        if not len(self.labels):
            return np.full(len(patterns), 0.5)
        similar = self.project(patterns) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        # A neighbour at distance d votes with 1 / (d + a little), so close ones decide.
        weight = 1 / (1.001 - np.clip(np.take_along_axis(similar, near, 1), 0, 1))
        return (weight * self.labels[near]).sum(1) / weight.sum(1)


def fit(training: DataFrame) -> Voters:
    """Learn from rows of ``text`` and ``label`` (0 or 1); patterns are counted on the executors."""
    rows = with_patterns(training.select("label", "text"), "patterns").select("label", "patterns").toArrow()
    labels = rows["label"].to_numpy().astype(np.float32)
    if not len(labels):
        return Voters(np.ones(COLUMNS, np.float32), np.zeros((COLUMNS, 1), np.float32), np.zeros((0, 1), np.float32), labels)
    matrix = np.frombuffer(b"".join(rows["patterns"].to_pylist()), np.float16).reshape(len(labels), -1).astype(np.float32)
    # Patterns that most documents have say less.
    weights = np.log1p(len(labels) / (1 + (matrix > 0).sum(0))).astype(np.float32)
    weights[-1] = 3 * weights.mean()
    weighted = matrix * weights
    used = np.flatnonzero(weighted.any(0))
    _, vectors = np.linalg.eigh(weighted[:, used].T @ weighted[:, used])
    basis = np.zeros((matrix.shape[1], min(DIMENSIONS, len(used))), np.float32)
    basis[used] = vectors[:, ::-1][:, : basis.shape[1]]
    space = Voters(weights, basis, np.zeros((0, basis.shape[1]), np.float32), labels)
    return Voters(weights, basis, space.project(matrix), labels)


def with_patterns(df: DataFrame, name: str, text: str = "text") -> DataFrame:
    """Add each text's pattern row as packed half-precision numbers."""

    def compute(batch: pa.RecordBatch):
        for part, data, at in flat.chunks(batch, text):
            matrix = pattern_matrix(data, at).astype(np.float16)
            yield part, [pa.array([row.tobytes() for row in matrix], pa.binary())]

    return add_columns(df, f"`{name}` binary", compute)


def with_quality(df: DataFrame, voters: Voters, name: str = "quality", text: str = "text") -> DataFrame:
    """Add the vote on each whole text, from 0 (poor) to 1; null texts count as empty."""
    shared = df.sparkSession.sparkContext.broadcast(voters)

    def compute(batch: pa.RecordBatch):
        for part, data, at in flat.chunks(batch, text):
            matrix = pattern_matrix(data, at)
            scores = [shared.value.score(matrix[i : i + 500]) for i in range(0, len(matrix), 500)]
            yield part, [pa.array(np.concatenate(scores).astype(np.float64))]

    return add_columns(df, f"`{name}` double", compute)


#: One document in so many is held out from learning.
FOLDS, HELD_OUT = 5, 0
#: Documents with this vote or more are kept.
GOOD = 0.3


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality vote on each document, learned from the labels outside the held-out fold."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    voters = fit(training_rows(docs, labels, "quality", fold("doc_id", FOLDS) != HELD_OUT, VOTERS))
    return with_quality(docs, voters, "score").select(
        "doc_id",
        F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
