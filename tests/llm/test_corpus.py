"""Corpus operators against brute-force answers on small invented rows, odd ones included."""

import re
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sluice.llm import decontaminate, near_duplicates, private_data, quality_rules, repeats, wrappers
from sluice.llm.labels import training_rows
from sluice.llm.toxicity import maximal_segments

rng = np.random.default_rng(7)
WORDS = [f"w{i}é" if i % 9 == 0 else f"word{i}" for i in range(400)]
LONG = " ".join(rng.choice(WORDS, 300))
PASSAGE = " ".join(rng.choice(WORDS, 45))
# Invented texts; the addresses and numbers in them belong to nobody.
TEXTS = [
    None, "", "one", "One", " \n ", LONG, LONG.upper(), LONG + " more words here", LONG,
    "start " + PASSAGE + " x", "other " + PASSAGE + " y", PASSAGE[:150],
    "mail a.b@mail.example.com or +49 (30) 1234-5678, 10.0.0.255 and 1.2.3.999; 4111 1111 1111 1111",
    "same line\nsame line\n\n### | same line\nsame line", "a b c a b c a b c",
]


def table(spark):
    rows = [(i, t, "en", None, "clash") for i, t in enumerate(TEXTS)] + [(5, LONG, None, "s", "clash"), (None, "no id", "en", "s", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")


def test_repeated_bytes_go(spark):
    docs = table(spark)
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(b[i : i + 200] for _, b in rows for i in range(len(b) - 199))
    expected = []
    for doc_id, b in rows:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        expected.append((doc_id, int(gone.sum()), np.frombuffer(b, np.uint8)[~gone].tobytes()))
    found = [(r.doc_id, r.n_removed, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_near_copies_share_a_group(spark):
    groups = {r.doc_id: r.component_id for r in near_duplicates.groups_of(table(spark)).collect()}
    # Only A-Z are lowered, so the upper-case copy with its accents is another text.
    expected = {i: i for i in range(len(TEXTS))} | {3: 2, 7: 5, 8: 5, 10: 9, None: None}
    assert groups == expected


def test_copies_go_from_four_fifths_on(spark):
    # 296 shingles and 296 others share 265 of 327, a similarity of 0.81.
    words = [f"v{i}" for i in range(300)]
    rows = [(1, " ".join(words)), (2, " ".join(words[31:] + [f"u{i}" for i in range(31)])), (3, PASSAGE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in near_duplicates.without_copies(spark, docs, "").collect()) == [1, 3]
    assert {r.doc_id: r.component_id for r in near_duplicates.groups_of(docs).collect()} == {1: 1, 2: 2, 3: 3}
    assert [near_duplicates.agreeing_slots(s) for s in (85, 80)] == [68, 62]


def test_benchmark_passages_are_found_and_cut(spark):
    items = spark.createDataFrame([(1, PASSAGE), (2, "ONE"), (3, None), (None, "x"), (1, PASSAGE)], "item_id long, text string")
    found = {r.doc_id: r.found for r in decontaminate.with_benchmark_spans(table(spark), items).collect()}
    assert [found[9]["n_hit"], found[9]["items"], found[2]["items"], found[0]["n_words"]] == [45, [1], [2], 0]
    span = found[9]["spans"][0]
    assert TEXTS[9][span["start"] : span["stop"]] == PASSAGE


def test_identifiers_and_rules(spark):
    found = {r.doc_id: r.found for r in private_data.with_private_spans(table(spark)).collect()}
    assert {k: [m["value"] for m in found[12][k]] for k in private_data.FORMS} == {
        "email": ["a.b@mail.example.com"], "ip": ["10.0.0.255"], "card": ["4111 1111 1111 1111"], "phone": ["+49 (30) 1234-5678"],
    }
    counts = {r.doc_id: r for r in quality_rules.judged(table(spark)).collect()}
    assert [counts[13][c] for c in ("n_words", "n_symbols", "n_dup_lines")] == [10, 4, 2]
    assert [counts[14].n_repeat_words, counts[0].n_words, counts[5].n_words] == [9, 0, len(re.findall(r"\S+", LONG))]


def test_article_without_template(spark):
    page = "<nav><a>m{0}</a></nav><div class='ad'>buy {0}</div><article><h1>T{0}</h1><p>a &amp; b{0}<p>c <b>d</b></article><footer>f{0}"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(9)] + [(9, None, None), (10, "x", "")]
    found = wrappers.with_article(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"T{i} a & b{i} c d" for i in range(9)} | {9: "", 10: ""}


def disclosed(spark, texts):
    """The terms marked in each text."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = private_data.with_private_spans(docs).orderBy("doc_id").collect()
    return [[r.text[t.start : t.stop] for t in r.terms or ()] for r in found]


# Invented names and addresses, for this test only.
def test_disclosing_terms_among_copies(spark):
    beside = [f"{a} Zorvane {b} z.q@mail.example.com {c}" for a, b, c in (("from", "writes", "today"), ("call", "under", "soon"), ("asks", "about", "more"))]
    assert disclosed(spark, beside + beside[:1] * 40 + [f"{beside[0]} in letter {i}" for i in range(40)])[:3] == [["Zorvane"]] * 3


def test_disclosing_terms_far_from_the_identifier(spark):
    def filler(k):
        return " ".join(f"{WORDS[(31 * k + i) % 400]}" for i in range(30))

    common = [f"{a} {b} text" for a in ("dear", "this", "that", "what") for b in ("been", "here", "gone", "seen")]
    letters = [f"{a} Zorvane {b} {filler(k)} z.q@mail.example.com" for k, (a, b) in enumerate((("dear", "been"), ("this", "here"), ("that", "gone")))]
    found = disclosed(spark, [*letters, "what ZORVANE seen", *common])
    assert all("Zorvane" in f for f in found[:3]) and found[3] == ["ZORVANE"]


def test_terms_are_extracted_once_with_their_neighbours(spark):
    # Invented texts and addresses, for this test only.
    texts = ["Dear Zorvane a.long@mail.example.com Writes", "", None, "a b c", "Same same", "Same same"]
    found = private_data.occurrences(spark.createDataFrame(list(enumerate(texts)), "row long, text string"))
    assert found._jdf.queryExecution().executedPlan().toString().count("regexp_extract_all") == 1
    around = lambda before, after: spark.range(1).select(F.xxhash64(F.lit(before), F.lit(after))).first()[0]
    same = [("same", "Same", around(None, "same")), ("same", "same", around("Same", None))]
    dear = [("dear", "Dear", around(None, "Zorvane")), ("zorvane", "Zorvane", around("Dear", "Writes")), ("writes", "Writes", around("Zorvane", None))]
    assert sorted(map(tuple, found.collect())) == sorted([(0, *t) for t in dear] + [(k, *t) for k in (4, 5) for t in same])


def articles(spark, pages):
    rows = [(i, f"http://h.example/{i}", page) for i, page in enumerate(pages)]
    found = wrappers.with_article(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_names_do_not_hide_the_article(spark):
    page = "<body class='has-sidebar'><form><article class='post comments-open'><p>long text {0} of page {0}</article><div class=sidebar>s{0}</div></form>"
    assert articles(spark, [page.format(i) for i in range(3)]) == [f"long text {i} of page {i}" for i in range(3)]


def test_titles_and_leads_beside_the_body_stay(spark):
    page = "<article><h2>Title {0}</h2><div class='lead'>Lead {0}</div><div class='body'>{1}</div></article>"
    texts = [f"word{i} " * 200 for i in range(8)]
    assert articles(spark, [page.format(i, t) for i, t in enumerate(texts)]) == [f"Title {i} Lead {i} {t.strip()}" for i, t in enumerate(texts)]


def test_template_texts_go_from_two_pages_on(spark):
    page = "<div class='legal'>{1}</div><p>text {0}</p>"
    assert articles(spark, [page.format(i, "All rights reserved") for i in range(2)]) == ["text 0", "text 1"]
    # One page with another wording leaves the others as they are.
    notices = ["All rights reserved"] * 9 + ["Some rights reserved"]
    assert articles(spark, [page.format(i, n) for i, n in enumerate(notices)])[:9] == [f"text {i}" for i in range(9)]
    # Long texts that differ only at their end are different texts.
    texts = ["x" * 5000 + str(i) for i in range(8)]
    assert articles(spark, [f"<p>{t}</p>" for t in texts]) == texts


def test_segments_join_over_small_gaps():
    assert maximal_segments([(0, 2.0), (1, 3.0), (900, 2.0)], 0.01) == [(0, 1, 5.0), (900, 900, 2.0)]


def test_segments_are_those_of_the_definition():
    """Best passage first, then the same on both sides of it, over small whole-number scores."""

    def split(scores, at):
        spans = [(sum(scores[i:j]), i - j, i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        best, size, start = max(spans, default=(0, 0, 0), key=lambda s: (s[0], s[1], -s[2]))
        if best <= 0:
            return []
        stop = start - size
        return [*split(scores[:start], at), (at + start, at + stop - 1, float(best)), *split(scores[stop:], at + stop)]

    for _ in range(300):
        # Distinct fractions keep totals apart, as ties have more than one right answer.
        places = np.sort(rng.choice(30, rng.integers(0, 12), replace=False)).tolist()
        hits = [(p, float(rng.integers(1, 9)) + (p + 1) / 1009) for p in places]
        scores = [dict(hits).get(p, -2.0) for p in range(30)]
        found, expected = maximal_segments(hits, 2.0), split(scores, 0)
        assert [s[:2] for s in found] == [s[:2] for s in expected]
        assert np.allclose([s[2] for s in found], [s[2] for s in expected])


def test_segments_far_apart_take_linear_time():
    hits = [(i * 1000, 2.0) for i in range(300_000)]
    start = time.process_time()
    assert len(maximal_segments(hits)) == len(hits)
    assert time.process_time() - start < 5


def test_equal_texts_train_with_their_largest_label(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["same", "same", "other", None])], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 0), (1, 1), (1, 0), (2, 0), (3, None)], "doc_id long, toxic int")
    found = training_rows(docs, labels, "toxic", F.lit(True), 100).collect()
    assert sorted(map(tuple, found)) == [(0, "same", 1), (2, "other", 0)]
