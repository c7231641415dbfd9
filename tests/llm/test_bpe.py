import os
import unicodedata

import pytest
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase

from sluice.llm import bpe

# Invented texts: marks, white space of all kinds, special tokens, composed letters, emoji.
TEXTS = [
    None, "", " ", "Hello, WORLD! don't I'll", "aaaaaaa aaa", "ΑΣ Σ İstanbul", "a<|endoftext|>b <|startoftext|>",
    "x\x1cy\x85q\xa0r", "é é ½²", "你好123", "x" * 3000, "🙂🙂 <|", "one\ttwo\n\nthree",
]


def test_equals_the_library_and_decodes(spark):
    path = bpe.default_vocabulary()
    library = Tokenizer.from_file(path)
    rows = [(i, t, "old") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "old")]
    df = spark.createDataFrame(rows, "doc_id int, text string, tokens string")
    found = bpe.encode(df, path)
    assert found.columns == ["doc_id", "text", "tokens"]
    for row in bpe.decode(found, path).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.tokens == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_lowers_every_character_as_the_library_does():
    encoder = bpe.Encoder(bpe.Vocabulary(bpe.default_vocabulary()))
    lower = Lowercase()
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha() or c in bpe.CAPITALS]
    letters = [c for c in letters if unicodedata.normalize("NFC", c) == c]
    assert [encoder.pieces(c)[0] for c in letters] == [lower.normalize_str(c) for c in letters]


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="needs the document tables")
def test_both_passes_agree(spark, small_dir):
    path = bpe.default_vocabulary()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("text")
    once = bpe.encode(docs, path, decoded="decoded").collect()
    assert once == bpe.decode(bpe.encode(docs, path), path).collect()
    assert bpe.encode(docs.limit(0), path).count() == 0
