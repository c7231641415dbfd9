"""Byte-pair encoding and decoding of whole corpora with a public tokenizer's vocabulary.

Texts are cut at white space; every distinct piece of a batch is encoded once.  The
symbols of all new pieces lie in one flat numpy array, and each merge round finds the
ranks of all neighbouring pairs by binary search over the sorted pair keys, then joins
the lowest-ranked pair of every word at the same time.

The vocabulary is a ``tokenizers`` JSON file of the kind with word ends: NFC and lower
case, white space dropped, byte-level symbols, ``</w>`` on the last symbol of a word.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.flat import slices
from sluice.llm.frames import add_columns, documents, sha256_hex

#: How the vocabulary's authors split normalised text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+")
#: Characters that Python takes for white space and Unicode doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE = regex.compile(r"\p{White_Space}+")
#: Capitals that the library lowers and older Unicode tables of Python don't know: single
#: ones with their small letters, then whole alphabets with the distance to theirs.
CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B}
CAPITALS |= {c: c + 0x20 for c in range(0x10D50, 0x10D66)} | {c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}
NEWER = re.compile("[" + "".join(map(chr, CAPITALS)) + "]")
#: Pieces whose encoding a worker remembers at most; then it starts afresh.
REMEMBERED = 60_000
NO_RANK = np.int64(1 << 40)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    shifted = iter(range(256, 512))
    return [chr(b if b in plain else next(shifted)) for b in range(256)]


class Vocabulary:
    """What encoding and decoding need of a tokenizer file; a few MB, whatever the corpus."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.texts = [""] * size
        for text, i in [*ids.items(), *self.special.items()]:
            self.texts[i] = text
        self.inner = np.array([ids[s] for s in byte_symbols()], np.int64)
        self.final = np.array([ids[s + end] for s in byte_symbols()], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.joined = np.array([ids[a + b] for a, b in pairs], np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def following(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that begin at the given places; pairs don't cross words."""
        after = np.minimum(at + 1, len(symbols) - 1)
        inside = (word[at] == word[after]) & (after > at)
        return np.where(inside, self.pair_ranks(symbols[at], symbols[after]), NO_RANK)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and how many each word has."""
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols, word = self.inner[data], np.repeat(np.arange(len(raw)), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.final[data[ends]]
        done_ids, done_words = [], []
        ranks = self.following(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            length = np.diff(np.append(first, len(word)))
            lowest = np.minimum.reduceat(ranks, first)
            if (lowest == NO_RANK).any():
                open_ = np.repeat(lowest < NO_RANK, length)
                done_ids.append(symbols[~open_])
                done_words.append(word[~open_])
                symbols, word, ranks = symbols[open_], word[open_], ranks[open_]
                lowest, length = lowest[lowest < NO_RANK], length[lowest < NO_RANK]
            hit = ranks == np.repeat(lowest, length)
            place = np.flatnonzero(hit)
            if len(place) > 1 and (np.diff(place) == 1).any():
                # Of touching hits (as in "aaa") every second one counts, from the left.
                run = np.maximum.accumulate(np.where(np.diff(place, prepend=-2) > 1, place, 0))
                hit[place[(place - run) % 2 == 1]] = False
                place = np.flatnonzero(hit)
            symbols[place] = self.joined[ranks[place]]
            keep = np.ones(len(symbols), bool)
            keep[place + 1] = False
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            place -= np.arange(len(place))
            for changed in (place, place[place > 0] - 1):
                ranks[changed] = self.following(symbols, word, changed)
        if not done_ids:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        ids, owner = np.concatenate(done_ids), np.concatenate(done_words)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.bincount(owner, minlength=len(words))


class Codes(dict):
    """Numbers pieces as they come up and lists those that are new."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self[piece] = code = len(self)
        return code


class Encoder:
    """Encodes lists of texts; remembers the pieces it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.marks = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")")
        self.forget()

    def forget(self) -> None:
        self.codes = Codes()
        self.start = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int64)

    def pieces(self, text: str) -> list[str]:
        """The text's white-space-free pieces, normalised; special tokens stay as they are."""
        out: list[str] = []
        for k, part in enumerate(self.marks.split(text) if "<|" in text else [text]):
            if k % 2:
                out.append(" " + part)  # no piece has a space, so this can't be mistaken
                continue
            part = unicodedata.normalize("NFC", part)
            plain = not SEPARATORS.search(part)
            # Each letter is lowered by itself, so a final sigma has no form of its own.
            part = part.replace("Σ", "σ").lower()
            if not part.isascii() and NEWER.search(part):
                part = part.translate(CAPITALS)
            out += part.split() if plain else [x for x in WHITE.split(part) if x]
        return out

    def learn(self, pieces: list[str]) -> None:
        words: list[str] = []
        counts = []
        for piece in pieces:
            found = [] if piece[0] == " " else WORD.findall(piece)
            words += found
            counts.append(len(found))
        ids, sizes = self.vocabulary.merge(words) if words else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
        count = np.diff(ends, prepend=0)
        start = ends - count
        for k, piece in enumerate(pieces):
            if piece[0] == " ":
                start[k], count[k] = len(ids), 1
                ids = np.append(ids, self.vocabulary.special[piece[1:]])
        self.start = np.concatenate([self.start, start + len(self.ids)])
        self.count = np.concatenate([self.count, count])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the n + 1 offsets of the texts."""
        if len(self.codes) > REMEMBERED:
            self.forget()
        pieces = [self.pieces(t) for t in texts]
        total = sum(map(len, pieces))
        code = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(pieces)), np.int64, total)
        if self.codes.new:
            self.learn(self.codes.new)
            self.codes.new = []
        count = self.count[code]
        ends = np.cumsum(count)
        total = int(ends[-1]) if len(ends) else 0
        at = np.repeat(self.start[code] - (ends - count), count) + np.arange(total)
        rows = np.cumsum([0, *map(len, pieces)])
        return self.ids[at], np.concatenate([[0], ends])[rows]


def token_texts(texts: list[str], ids: np.ndarray, at: np.ndarray) -> pa.Array:
    """The text of each row of token ids: the tokens as the vocabulary writes them, a space between."""
    found, ends = list(map(texts.__getitem__, ids.tolist())), at.tolist()
    return pa.array([" ".join(found[i:j]) for i, j in zip(ends, ends[1:])], pa.string())


def encode(df: DataFrame, vocabulary_path: str, text: str = "text", tokens: str = "tokens", decoded: str | None = None) -> DataFrame:
    """Add the token ids of each whole text as an array column; null and empty texts have none.

    ``decoded`` names a further column for the text that the ids stand for, which saves
    passing them to a second Python worker.
    """
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path))

    def compute(batch: pa.RecordBatch):
        encoder = Encoder(shared.value)
        column = batch.column(text).fill_null("")
        for a, b in slices(np.asarray(pc.binary_length(column)), 500_000):
            ids, at = encoder.encode(column.slice(a, b - a).to_pylist())
            arrays = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))]
            yield batch.slice(a, b - a), arrays + ([token_texts(shared.value.texts, ids, at)] if decoded else [])

    return add_columns(df, f"`{tokens}` array<int>" + (f", `{decoded}` string" if decoded else ""), compute)


def decode(df: DataFrame, vocabulary_path: str, tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """Add the text of each row's token ids; null and empty arrays stand for an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path))

    def compute(batch: pa.RecordBatch):
        column = batch.column(tokens)
        sizes = np.asarray(pc.list_value_length(column).fill_null(0)).astype(np.int64)
        for a, b in slices(sizes, 500_000):
            ids = column.slice(a, b - a).flatten().to_numpy(zero_copy_only=False)
            yield batch.slice(a, b - a), [token_texts(shared.value.texts, ids, np.concatenate([[0], np.cumsum(sizes[a:b])]))]

    return add_columns(df, f"`{decoded}` string", compute)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text, for every document."""
    encoded = encode(documents(spark, folder), default_vocabulary(), decoded="decoded")
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        sha256_hex(F.array_join(F.col("tokens").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256_hex(F.col("decoded")).alias("decoded_sha256"),
    )


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids and the text these stand for."""
    return encode(docs, default_vocabulary(), decoded="decoded")
