"""The quality vote on small made-up texts."""

import numpy as np

from sluice.llm import quality

rng = np.random.default_rng(2)
LETTERS = list("abcdefghijklmnopqrstuvwxyz")
VOCABULARY = [["".join(rng.choice(LETTERS, 6)) for _ in range(40)] for _ in range(2)]


def text(label):
    """Sentences of one of two vocabularies whose words look alike."""
    return " ".join(" ".join(rng.choice(VOCABULARY[label], 8)) + "." for _ in range(12))


def test_wording_decides_between_texts_of_the_same_shape(spark):
    rows = [(i, i % 2, text(i % 2)) for i in range(300)]
    voters = quality.fit(spark.createDataFrame(rows[:200], "doc_id long, label int, text string"))
    # Held-out texts, and null and empty ones, beside a column that clashes with the result's.
    others = spark.createDataFrame([(*r, "old") for r in rows[200:]] + [(-1, 0, None, "old"), (-2, 0, "", None)], "doc_id long, label int, text string, quality string")
    found = quality.with_quality(others, voters).collect()
    right = [(r.quality >= 0.5) == bool(r.label) for r in found if r.doc_id > 0]
    assert len(found) == 102 and np.mean(right) > 0.9
    empty = {r.quality for r in found if r.doc_id < 0}
    assert len(empty) == 1 and 0 <= empty.pop() <= 1


def test_without_labels_every_vote_is_even(spark):
    docs = spark.createDataFrame([(1, 1, "a text")], "doc_id long, label int, text string")
    voters = quality.fit(docs.limit(0))
    assert [r.quality for r in quality.with_quality(docs, voters).collect()] == [0.5]
