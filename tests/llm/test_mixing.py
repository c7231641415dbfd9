"""Target weights of sources, and that the mix takes about as many words as they ask for."""

import re
from collections import Counter

import numpy as np

from sluice.llm import mixing


def brute_force_targets(sizes):
    """Targets by source name: what is above a limit is dealt out again until nothing is."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {s: mixing.WEIGHTS[i % len(mixing.WEIGHTS)] for i, s in enumerate(names)}
    full, target = set(), {}
    for _ in range(len(names) + 1):
        left = mixing.SHARE * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        open_weights = sum(weights[s] for s in names if s not in full)
        target = {s: 2 * sizes[s] if s in full else weights[s] * left / open_weights for s in names}
        full |= {s for s in names if target[s] > 2 * sizes[s]}
    return target


def corpus():
    rng = np.random.default_rng(3)
    sources = ["web", "books", None, "é", "z", "code", "𝒳", "￮", ""]
    chances = np.array([30, 10, 5, 3, 2, 2, 2, 2, 2]) / 58
    rows = [(i, "a b " * int(rng.lognormal(3, 1)), sources[rng.choice(9, p=chances)], "clash") for i in range(3000)]
    rows += [(i, "same words here", "web", None) for i in range(3000, 5000)]
    return rows + [(5000, None, "web", None), (5001, "", "empty source", None), (5001, "", "empty source", None), (None, " \n", None, None)]


def test_mix_follows_the_weights(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    found = mixing.with_copies(docs).collect()
    sizes, taken = Counter(), Counter()
    longest = Counter()
    for _, text, source, _ in rows:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += size
        longest[source] = max(longest[source], size)
    expected = brute_force_targets(sizes)
    assert len(found) == len(rows)
    for row in found:
        assert row.source_size == sizes[row.source] and 0 <= row.copies <= 2
        assert abs(row.target - expected[row.source]) < 1e-6 * max(1, row.target)
        taken[row.source] += row["size"] * row.copies
    assert all(abs(taken[s] - expected[s]) <= longest[s] + 1e-3 * sizes[s] for s in sizes)
    again = {(r.doc_id, r.copies) for r in mixing.with_copies(docs.repartition(5)).collect()}
    assert again == {(r.doc_id, r.copies) for r in found}


def test_mixture_repeats_whole_documents(spark):
    rows = [(i, "one two three", "a" if i % 4 else "b", i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long")
    mixed = Counter(tuple(r) for r in mixing.mixture(docs).collect())
    # Ten documents of the second source have a limit of 20 copies, a quarter of 60 is 15.
    assert set(mixed) <= set(rows) and sum(mixed.values()) in (59, 60, 61) and max(mixed.values()) <= 2
    assert mixing.mixture(docs.limit(0)).count() == 0
    empty = spark.createDataFrame([(1, None, None)], "doc_id long, text string, source string")
    assert [(r["size"], r.target, r.copies) for r in mixing.with_copies(empty).collect()] == [(0, 0.0, 0)]
