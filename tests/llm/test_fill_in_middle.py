"""Cuts against a plain split of the text, and the exact way back."""

import hashlib
import re

import numpy as np

from sluice.llm import fill_in_middle as fim

rng = np.random.default_rng(5)
TEXTS = [None, "", "\n", "\n\n\n", "one line", "é\nß\r\nend", "ends with a break\n", "has <P> in it\nx", "<\nP>\n<S\n>", "𝒳" * 5000 + "\n" + "y"]
TEXTS += ["".join(rng.choice(list("ab é\n𝒳<>"), rng.integers(1, 900))) for _ in range(150)] + ["line\n" * 70000 + "last"]


def brute_force(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    one, two = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:one]), "".join(lines[one:two]), "".join(lines[two:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_and_way_back(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "a\nb", None), (3, "a\nb", None), (3, "a\nb", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = fim.with_middle_last(docs)
    assert found.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars"]
    found = found.withColumn("restored", fim.restored(found.text, found.form)).collect()
    got = sorted([(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.text, r.restored) for r in found], key=repr)
    assert got == sorted([(i, *brute_force(i, t), t or "") for i, t, _ in rows], key=repr)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fim.with_middle_last(docs.limit(0)).count() == 0


def test_skip_list_finds_every_rank():
    for n in (0, 1, 7, 8, 9, 64, 65, 1000):
        widths = rng.integers(0, 9, (n, 2))
        sums = np.vstack([np.zeros((1, 2), int), np.cumsum(widths, axis=0)])
        assert (fim.SkipList(widths).before(np.arange(n + 1)) == sums).all()
