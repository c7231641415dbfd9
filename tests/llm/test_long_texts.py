"""Long and unusual texts, which once took quadratic time, ended a query or lost their article."""

import base64
import os
import random
import re

import pytest

from sluice.llm import lengths, private_data, wrappers

rng = random.Random(2)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def identifiers(text):
    """Spans by kind as the plain patterns give them, invalid matches dropped."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9](?:[ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(form, text) if valid(m[0])] for kind, (form, valid) in forms.items()}


# Invented texts and numbers; none belongs to anybody.
def test_identifiers_equal_the_plain_patterns(spark):
    pieces = ["4111 1111 1111 1111", "12-34", " - ", "+49 (30) 123-45678", "1.2.3.4", "300.1.1.1", "a.b@x.example.com", "é", " ", "7", "12 ", "--", "\n", "𝒳"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 60))) for _ in range(400)]
    texts.append(", ".join(str(rng.randrange(10, 99999)) for _ in range(150_000)))
    texts.append(" ".join(f"é{i} u{i % 5000}@mail.example.com wrote" for i in range(10_000)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = private_data.with_identifiers(docs).select("doc_id", "found").collect()
    for row in found:
        assert {k: [(m.start, m.stop) for m in row.found[k]] for k in private_data.FORMS} == identifiers(texts[row.doc_id])


def test_identifiers_of_a_long_list_are_replaced(spark):
    text = "\n".join(f"{i}: u{i % 3000}@mail.example.com, 10.0.{i % 250}.1" for i in range(6000))
    schema = "doc_id long, text string, row string, found long, terms string, document string"
    docs = spark.createDataFrame([(1, text, "r", 2, "t", "d"), (2, None, None, None, None, None), (3, "", "r", 1, "t", "d")], schema)
    clean = {r.doc_id: r for r in private_data.without_private_data(spark, docs, "").collect()}
    assert clean[1].text == "\n".join(f"{i}: [EMAIL], [IP]" for i in range(6000))
    assert (clean[2].text, clean[3].text, clean[1].row, clean[1].found, clean[1].terms) == (None, "", "r", 2, "t")


def article_texts(spark, pages):
    rows = [(i, f"http://{host}/{i}", page) for i, (host, page) in enumerate(pages)]
    found = wrappers.with_article(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_articles_are_not_lost(spark):
    story = "A long story about rivers and the towns beside them. " * 9
    version = "<nav>menu</nav><article><h1>Rivers</h1><p>{}</p><p>{}</p></article>"
    pages = [("two.example", version.format(story, word)) for word in ("today", "yesterday")]
    pages += [("same.example", version.format(story, "x") + space) for space in ("", " ")]
    pages += [("svg.example", "<p>before <svg class='i'/> after</p><p>next <svg><text>no</text></svg>line</p><iframe src=x><p>end")]
    pages += [("deep.example", "<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>last")]
    body = " ".join(story.split())
    assert article_texts(spark, pages) == [
        f"Rivers {body} today", f"Rivers {body} yesterday", f"Rivers {body} x", f"Rivers {body} x",
        "before after next line end", "deep last",
    ]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_white_space_is_counted_as_by_the_tokenizer(monkeypatch):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.read().splitlines())}
    encoding = tiktoken.Encoding("test", pat_str=lengths.PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert lengths.count_tokens(encoding, "a" + " " * 1_200_000 + "b") > 2
    assert lengths.count_tokens(encoding, "\n" * 3_000_000) > 0
    short = re.compile(lengths.LONG_SPACE.pattern.replace("4096", "3"))
    monkeypatch.setattr(lengths, "LONG_SPACE", short)
    for _ in range(3000):
        text = "".join(rng.choices([" ", "\n", "\t", "\xa0", "\x1c", " ", "a", "é.", "7", "'s"], weights=[9, 5, 2, 2, 1, 1, 2, 2, 1, 1], k=rng.randrange(40)))
        assert lengths.count_tokens(encoding, text) == len(encoding.encode_ordinary(text))
