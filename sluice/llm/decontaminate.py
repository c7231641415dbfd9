"""Finding and removing benchmark passages in a corpus.

Each shard of documents gets an index over its words (those that the benchmark uses at
all), and every ten-word window of every benchmark item is looked up in it.  The places
found are merged into spans, which can be cut from the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import flat
from sluice.llm.fm_index import FMIndex
from sluice.llm.frames import add_columns, documents, sha256_hex

#: Consecutive words that give a passage away; a shorter item counts as a whole.
WINDOW = 10
#: Benchmark text that is searched for at once; a larger benchmark takes several passes.
BLOCK_BYTES = 32_000_000
#: Letters and digits; ASCII marks, spaces and control characters end words.
INSIDE = flat.byte_table([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


def word_hashes(data: np.ndarray, at: np.ndarray):
    starts, ends, first = flat.words(data, at, INSIDE)
    return flat.range_hashes(flat.prefix_sums(data), starts, ends), starts, ends, first


@dataclass(frozen=True)
class Phrases:
    """The distinct windows of a block of benchmark items."""

    vocabulary: np.ndarray
    patterns: np.ndarray
    lengths: np.ndarray
    item_at: np.ndarray
    items: np.ndarray

    @staticmethod
    def of(items: pa.Table) -> Phrases:
        batch = items.combine_chunks().to_batches()
        data, at = flat.text_bytes(batch[0].column("text")) if batch else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
        ids = batch[0].column("item_id").to_numpy(zero_copy_only=False) if batch else np.zeros(0, np.int64)
        hashes, _, _, first = word_hashes(data, at)
        vocabulary, symbols = np.unique(hashes, return_inverse=True)
        symbols = np.append(symbols + 1, np.zeros(WINDOW, np.int64))
        sizes = np.diff(first)
        counts = np.where(sizes >= WINDOW, sizes - WINDOW + 1, (sizes > 0).astype(np.int64))
        row = np.repeat(np.arange(len(sizes)), counts)
        start = first[:-1][row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        length = np.minimum(sizes[row], WINDOW)
        patterns = symbols[start[:, None] + np.arange(WINDOW)] * (np.arange(WINDOW) < length[:, None])
        patterns, number = np.unique(patterns.reshape(-1, WINDOW), axis=0, return_inverse=True)
        owners = np.unique(np.column_stack([number.reshape(-1), ids[row]]).astype(np.int64), axis=0).reshape(-1, 2)
        item_at = np.searchsorted(owners[:, 0], np.arange(len(patterns) + 1))
        return Phrases(vocabulary, patterns, (patterns > 0).sum(1), item_at, owners[:, 1])

    def occurrences(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the windows found among the words of a shard, and the word each begins at."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.patterns) or not len(hashes):
            return none
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        symbols = np.where(self.vocabulary[at] == hashes, at + 1, 0)
        # Runs of benchmark words within a document; only those of a window's length can hold one.
        starts = np.zeros(len(hashes) + 1, bool)
        starts[first] = True
        new = (symbols > 0) & (starts[:-1] | np.concatenate([[True], symbols[:-1] == 0]))
        run_start = np.flatnonzero(new)
        stop = np.flatnonzero((symbols > 0) & (starts[1:] | np.concatenate([symbols[1:] == 0, [True]]))) + 1
        long = stop - run_start >= self.lengths.min()
        run_start, sizes = run_start[long], (stop - run_start)[long]
        if not len(run_start):
            return none
        # A zero follows each run.
        ends = np.cumsum(sizes + 1)
        place = np.repeat(run_start - (ends - sizes - 1), sizes + 1) + np.arange(ends[-1])
        text = symbols[np.minimum(place, len(symbols) - 1)]
        text[ends - 1] = 0
        index = FMIndex(text, len(self.vocabulary) + 1)
        low, high = index.search(self.patterns, self.lengths)
        counts = high - low
        number = np.repeat(np.arange(len(counts)), counts)
        rows = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(len(number))
        return number, place[index.locate(rows)]


FOUND = "struct<n_words: bigint, n_hit: bigint, items: array<bigint>, spans: array<struct<first: bigint, last: bigint, start: bigint, stop: bigint>>>"
KIND = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())),
     ("spans", pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "last", "start", "stop")])))]
)


def merged(spans: list[tuple]) -> list[dict]:
    """Overlapping and touching word spans as one; each is (first, last + 1, start, stop)."""
    out: list[list] = []
    for first, last, start, stop in sorted(spans):
        if out and first <= out[-1][1]:
            if last > out[-1][1]:
                out[-1][1], out[-1][3] = last, stop
        else:
            out.append([first, last, start, stop])
    return [dict(zip(("first", "last", "start", "stop"), s)) for s in out]


def _search(df: DataFrame, phrases: Phrases, name: str, text: str, earlier: str | None) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(phrases)

    def compute(batch: pa.RecordBatch):
        phrases = shared.value
        for part, data, at in flat.chunks(batch, text):
            hashes, starts, ends, first = word_hashes(data, at)
            number, word = phrases.occurrences(hashes, first)
            sizes = np.diff(first)
            out = [{"n_words": n, "n_hit": 0, "items": [], "spans": []} for n in sizes.tolist()]
            if earlier:
                out = part.column(earlier).to_pylist()
            order = np.argsort(word, kind="stable")
            number, word = number[order], word[order]
            row = np.searchsorted(first, word, "right") - 1
            for r in np.unique(row).tolist():
                mine = slice(*np.searchsorted(row, [r, r + 1]))
                a, found = word[mine], number[mine]
                b = a + phrases.lengths[found]
                own = data[at[r] : at[r + 1]]
                # Bytes that begin a character, summed up: from byte to character offsets.
                chars = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])
                spans = zip(*((x).tolist() for x in (a - first[r], b - first[r], chars[starts[a] - at[r]], chars[ends[b - 1] - at[r]])))
                items = np.concatenate([phrases.items[phrases.item_at[k] : phrases.item_at[k + 1]] for k in np.unique(found)])
                spans = merged([*spans, *(tuple(s.values()) for s in out[r]["spans"])])
                out[r] |= {"n_hit": sum(s["last"] - s["first"] for s in spans), "items": sorted({*out[r]["items"], *items.tolist()}), "spans": spans}
            yield part, [pa.array(out, KIND)]

    return add_columns(df, f"`{name}` {FOUND}", compute)


def with_benchmark_spans(df: DataFrame, benchmark: DataFrame, name: str = "found", text: str = "text") -> DataFrame:
    """Add what each whole text shares with ``benchmark`` (``item_id``, ``text``).

    ``spans`` are maximal runs of words that lie in some window's occurrence, as word and as
    character offsets (ends exclusive); ``items`` are the items concerned.  Null and empty
    texts have no words, items without words or id are not looked for.
    """
    benchmark = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for k in range(blocks):
        part = benchmark if blocks == 1 else benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        df = _search(df, Phrases.of(part.toArrow()), name if k == blocks - 1 else f"{name}_{k}", text, f"{name}_{k - 1}" if k else None)
    return df.drop(*(f"{name}_{k}" for k in range(blocks - 1)))


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages, and of which items."""
    found = with_benchmark_spans(documents(spark, folder), read_benchmark(spark, folder))
    items = F.array_join(F.array_sort(F.col("found.items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        sha256_hex(items).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with benchmark passages cut from their texts, columns unchanged.

    A document of which nothing but marks and spaces would stay is left out.
    """
    found = with_benchmark_spans(docs, read_benchmark(spark, folder), "found__")
    spans = F.col("found__.spans")
    # What lies before each span, and what follows the last one.
    before = F.transform(
        spans,
        lambda s, i: F.substring(
            F.col("text"),
            F.when(i == 0, 1).otherwise(F.get(spans, i - 1)["stop"] + 1).cast("int"),
            (s["start"] - F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["stop"])).cast("int"),
        ),
    )
    rest = F.substring(F.col("text"), (F.element_at(spans, -1)["stop"] + 1).cast("int"), F.length("text"))
    cut = F.when(F.size(spans) > 0, F.concat(F.array_join(before, ""), rest)).otherwise(F.col("text"))
    kept = found.where("found__.n_hit = 0 or found__.n_hit < found__.n_words").withColumn("text", cut)
    return with_length(kept.drop("found__"))


def with_length(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars``, if they have it, set to their texts' length."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
