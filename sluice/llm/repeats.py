"""Removing passages that occur more than once in a corpus, to the byte.

A byte goes if it lies in a string of 200 bytes that starts anywhere else too.  Sorting
all suffixes of a corpus would find these strings but moves hundreds of bytes for every
byte of text.  Here the suffixes are sampled by content: in every 200 bytes at least one
place is an anchor, and equal strings have their anchors at equal places.  Only anchors
whose next 64 bytes occur elsewhere take part in the sort, each with the 136 bytes before
it, so every repeated string can be told from an anchor in it.

The sort is a distributed merge sort.  Tasks over the texts make sorted, front-coded runs
of suffixes; these are exchanged by the anchors' 64 bytes and merged by a loser tree that
uses the known common prefixes.  Texts that occur more than once as a whole are one text.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import flat
from sluice.llm.frames import add_columns, documents, stored
from sluice.llm.suffix_merge import front_code, merge

#: Bytes of a string that counts as repeated, and of those that name an anchor.
LENGTH, GRAM = 200, 64
#: Starts of anchors within one string; also the most bytes before an anchor that matter.
REACH = LENGTH - GRAM
#: Suffixes that are merged in one task.
BUCKET = 20_000
SAME = np.arange(256, dtype=np.uint8)


def anchors(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, byte place in it and 64-byte hash of each anchor.

    An anchor begins the 64 bytes with the lowest hash among all those of some 200-byte
    string; of equally low ones, the first.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if len(data) < LENGTH:
        return none
    starts = np.arange(len(data) - GRAM + 1)
    grams = flat.range_hashes(flat.prefix_sums(data, SAME), starts, starts + GRAM)
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    width = 1
    while width * 2 <= REACH + 1:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = REACH + 1 - width
    if rest:
        low = np.minimum(low[:-rest], low[rest:])
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(low)]
    inside = np.arange(len(low)) + LENGTH <= at[1:][row]
    place = np.unique(low[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.searchsorted(at, place, "right") - 1
    return row, place - at[row], grams[place]


def anchor_table(rows: DataFrame) -> DataFrame:
    """``gram``, ``place`` and the text's two digests for every anchor."""

    def run(batches):
        for batch in batches:
            for part, data, at in flat.chunks(batch):
                row, place, grams = anchors(data, at)
                texts = [part.column(c).take(pa.array(row)) for c in ("one", "two")]
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(place), *texts], ["gram", "place", "one", "two"])

    return rows.select("text", "one", "two").mapInArrow(run, "gram bigint, place bigint, one bigint, two bigint")


RUN = "bucket bigint, shared array<int>, rests array<binary>, before array<binary>, places array<bigint>, ids array<bigint>, ones array<bigint>, twos array<bigint>"


def sorted_runs(texts: DataFrame, buckets: int) -> DataFrame:
    """Front-coded runs of the suffixes at ``places``, one for each bucket and slice of a batch."""

    def run(batches):
        for batch in batches:
            for part, data, at in flat.chunks(batch, most=16_000_000):
                entries = defaultdict(list)
                raw = data.tobytes()
                owners = zip(*(part.column(c).to_pylist() for c in ("id", "one", "two")))
                for owner, start, stop, places in zip(owners, at[:-1].tolist(), at[1:].tolist(), part.column("places").to_pylist()):
                    for place in places:
                        here = start + place
                        suffix = raw[here : min(here + LENGTH, stop)]
                        bucket = hash_bytes(suffix[:GRAM]) % buckets
                        entries[bucket].append((suffix, raw[max(start, here - REACH) : here], place, *owner))
                out = []
                for bucket, found in entries.items():
                    found.sort(key=lambda e: e[0])
                    shared, rests = front_code([e[0] for e in found])
                    _, before, places, ids, ones, twos = map(list, zip(*found))
                    out.append((bucket, shared.tolist(), rests, before, places, ids, ones, twos))
                names = [f.split()[0] for f in RUN.split(", ")]
                kinds = [pa.int64(), pa.list_(pa.int32()), *[pa.list_(pa.binary())] * 2, *[pa.list_(pa.int64())] * 4]
                columns = list(zip(*out)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return texts.mapInArrow(run, RUN)


def hash_bytes(value: bytes) -> int:
    """The same number for equal bytes in every process."""
    return (int.from_bytes(value) * 0x9E3779B97F4A7C15 % ((1 << 521) - 1)) >> 200


def repeated_reach(shared: np.ndarray, before: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For sorted suffixes, the least and most bytes before each at which a repeated string begins.

    ``shared`` is the prefix each has in common with the one before it.  A suffix without
    repeated strings has a least above its most.
    """
    n = len(before)
    least, most = np.full(n, LENGTH), np.full(n, -1)
    sizes = np.fromiter(map(len, before), np.int64, n)
    backwards = np.zeros((n, REACH), np.uint8)
    for i, b in enumerate(before):
        backwards[i, : len(b)] = np.frombuffer(b, np.uint8)[::-1]
    left = np.zeros(n, np.uint64)
    candidates = np.arange(n)
    for back in range(REACH + 1):
        if back:
            left = flat.mix(left + backwards[:, back - 1] + np.uint64(back << 8))
        # Neighbours in order that agree in all that a string from here has after the anchor.
        group = np.cumsum(shared < LENGTH - back)
        candidates = np.flatnonzero(sizes >= back)
        if not len(candidates):
            break
        key = flat.mix(left[candidates] + flat.mix(group[candidates].astype(np.uint64) + np.uint64(1 << 40)))
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        hit = candidates[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
        least[hit] = np.minimum(least[hit], back)
        most[hit] = back
    return least, most


def merged_spans(runs: DataFrame) -> DataFrame:
    """Byte spans of repeated strings around the anchors, from all runs of each bucket."""

    def run(table: pa.Table) -> pa.Table:
        columns = {c: table[c].to_pylist() for c in table.column_names}
        order = list(merge(list(zip(columns["shared"], columns["rests"]))))
        before = [columns["before"][r][k] for r, k, _, _ in order]
        least, most = repeated_reach(np.array([shared for _, _, shared, _ in order]), before)
        hit = np.flatnonzero(most >= least).tolist()
        place = np.array([columns["places"][order[i][0]][order[i][1]] for i in hit], np.int64)
        owners = [pa.array([columns[c][order[i][0]][order[i][1]] for i in hit], pa.int64()) for c in ("ids", "ones", "twos")]
        return pa.table([*owners, pa.array(place - most[hit]), pa.array(place + LENGTH - least[hit])], ["id", "one", "two", "start", "stop"])

    return runs.groupBy("bucket").applyInArrow(run, "id bigint, one bigint, two bigint, start bigint, stop bigint")


def without_repeats(df: DataFrame) -> DataFrame:
    """Add what is left of each text without repeated strings, for ``doc_id`` and ``text``.

    ``kept`` holds the remaining bytes, which may begin or end within a character;
    ``n_bytes``, ``n_removed`` and ``n_spans`` count the text's bytes, those removed and the
    runs they formed.  Null and empty texts have nothing to remove; of rows that are equal as
    a whole, all bytes go if there are 200 or more.
    """
    rows = df.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), "text").alias("two"))
    long = rows.where(F.octet_length("text") >= LENGTH)
    places = stored(anchor_table(long), "anchors")
    shared = places.groupBy("gram").agg(
        F.min("one").alias("a"), F.max("one").alias("b"), F.min("place").alias("c"), F.max("place").alias("d")
    )
    places = places.join(shared.where("a <> b or c <> d").select("gram"), "gram")
    places = stored(places.groupBy("one", "two").agg(F.collect_set("place").alias("places")), "repeated-anchors")

    texts = long.groupBy("one", "two").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    texts = stored(texts, "distinct-texts")
    total = places.agg(F.sum(F.size("places"))).first()[0] or 0
    chosen = rows.join(places.join(texts, ["one", "two"]).select("id", "one", "two", "places"), ["id", "one", "two"])
    spans = merged_spans(sorted_runs(chosen.select("id", "one", "two", "text", "places"), 1 + total // BUCKET))
    whole = long.select("id", "one", "two").join(texts.where("copies > 1").select("one", "two"), ["one", "two"])
    whole = whole.select("id", "one", "two", F.lit(0).cast("long").alias("start"), F.lit(2**62).alias("stop"))
    spans = spans.union(whole).groupBy("id", "one", "two").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    joined = rows.join(spans, ["id", "one", "two"], "left").select("doc_id", "text", "spans")

    def compute(batch: pa.RecordBatch):
        for part, data, at in flat.chunks(batch):
            out = []
            for start, stop, found in zip(at[:-1].tolist(), at[1:].tolist(), part.column("spans").to_pylist()):
                gone = np.zeros(stop - start + 1, bool)
                for s in found or ():
                    gone[s["start"] : min(s["stop"], stop - start)] = True
                runs = int(np.count_nonzero(gone[1:] < gone[:-1]))
                out.append((stop - start, int(gone.sum()), runs, data[start:stop][~gone[:-1]].tobytes()))
            columns = zip(*out)
            yield part, [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]

    return add_columns(joined, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", compute).drop("text", "spans")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes lie in repeated passages, and a digest of the rest."""
    found = without_repeats(documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
