"""Groups of documents that say nearly the same.

A document is the set of its five-word shingles.  SuperMinHash signatures put similar
sets into shared buckets; within the buckets, signatures that agree well enough link sets
into families.  Every link is then confirmed on the full sets of a family, and confirmed
links are joined into groups.

Nothing depends on a group's size.  Equal sets are one set from the start, buckets and
families beyond a fixed size are dealt out in blocks, each pair of blocks to a task of its
own, and a task gives back no more links than it takes to connect its rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm import flat
from sluice.llm.frames import add_columns, documents, stored
from sluice.llm.graph import Groups
from sluice.operators.components import components

#: Words in a shingle.
SHINGLE = 5
#: Least similarity of linked documents in per cent: for groups, and for copies that a corpus drops.
SIMILAR = 85
COPY = 80
#: Slots of a signature; a prime, so that every element can rank them all.
SLOTS = 101
#: Bands of so many slots: two sets of similarity 0.85 share none once in 10**8, of 0.80 once in 500,000.
BAND, BANDS = 4, 25
#: Share of similar enough sets whose signatures may agree in too few slots to be compared.
MISSED = 1e-5
#: Rows of a bucket, and shingles of a family, that meet in one task.
BUCKET_BLOCK = 2_000
FAMILY_BLOCK = 2_000_000

EMPTY_SLOT = np.uint64(2**64 - 1)


def agreeing_slots(similar: int) -> int:
    """Slots that must agree, so that of sets with this similarity at most ``MISSED`` are passed over."""
    slots, p, fewer = BAND * BANDS, similar / 100, 0.0
    for k in range(slots):
        fewer += math.comb(slots, k) * p**k * (1 - p) ** (slots - k)
        if fewer > MISSED:
            return k
    return slots


def shingle_sets(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    starts, ends, first = flat.words(data, at, flat.NOT_SPACE)
    runs, run_at = flat.windows(flat.range_hashes(flat.prefix_sums(data), starts, ends), first, SHINGLE)
    return [np.unique(runs[a:b]) for a, b in zip(run_at[:-1].tolist(), run_at[1:].tolist())]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, one row a set; equal slots are as likely as the sets are similar.

    Each element ranks all slots in an order of its own and gives the slot at rank r a value
    between r and r + 1; a slot keeps its smallest.  Once all slots of a set have one, no
    later rank can change it, so large sets stop after a rank or two.
    """
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = flat.mix(np.concatenate([*sets, np.zeros(0, np.uint64)]))
    stride = 1 + element % np.uint64(SLOTS - 1)
    offset = flat.mix(element) % np.uint64(SLOTS)
    slots = np.full((len(sets), SLOTS), EMPTY_SLOT)
    for rank in range(SLOTS):
        if not len(row):
            break
        value = np.uint64(rank << 32) | (flat.mix(element + np.uint64(rank)) >> np.uint64(32))
        slot = (stride * np.uint64(rank) + offset) % np.uint64(SLOTS)
        np.minimum.at(slots.reshape(-1), row * SLOTS + slot.astype(np.int64), value)
        going = (slots == EMPTY_SLOT).any(1)[row]
        row, element, stride, offset = row[going], element[going], stride[going], offset[going]
    return (flat.mix(slots[:, : BAND * BANDS]) >> np.uint64(56)).astype(np.uint8)


def with_signatures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_shingles``, ``content`` (a digest of the set) and ``signature``."""

    def compute(batch: pa.RecordBatch):
        for part, data, at in flat.chunks(batch, text):
            sets = shingle_sets(data, at)
            yield part, [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(map(digest, sets), pa.binary()),
                pa.array([s.tobytes() for s in signatures(sets)], pa.binary()),
            ]

    return add_columns(df, "n_shingles bigint, content binary, signature binary", compute)


def meeting_blocks(rows: DataFrame, sizes: DataFrame, key: str, most: int) -> DataFrame:
    """``rows`` whose group is in ``sizes``, dealt out so that any two of a group meet in a task.

    Groups up to ``most`` in ``size`` meet at once.  Larger ones are split into blocks by id,
    and each row goes to every pair of blocks that its own is part of.
    """
    blocks = F.ceil(F.col("size") / most).cast("int")
    dealt = rows.join(sizes.select(key, blocks.alias("blocks")), key).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (
        dealt.select("*", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .drop("other", "blocks")
        .repartition(key, "low", "high")
        .sortWithinPartitions(key, "low", "high", "id")
    )


def linked(dealt: DataFrame, key: str, value: str, find) -> DataFrame:
    """Links ``a``, ``b`` that ``find(ids, values, own)`` gives for each group of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []

        def flush(table: pa.Table, starts: np.ndarray):
            found: list[tuple[int, int]] = []
            ids, own = table["id"].to_numpy(), table["own"].to_numpy()
            values = table[value].to_pylist()
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                if b - a > 1:
                    found += find(ids[a:b], values[a:b], own[a:b])
            pairs = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        def changes(table: pa.Table) -> np.ndarray:
            columns = [table[c].to_numpy() for c in (key, "low", "high")]
            return np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1

        for batch in batches:
            waiting.append(pa.Table.from_batches([batch]))
            table = pa.concat_tables(waiting)
            starts = changes(table)
            if len(starts):  # the last group may go on in the next batch
                yield flush(table.slice(0, starts[-1]), np.concatenate([[0], starts]))
                waiting = [table.slice(starts[-1])]
        if waiting:
            table = pa.concat_tables(waiting)
            yield flush(table, np.concatenate([[0], changes(table), [len(table)]]))

    return dealt.select(key, "low", "high", "own", "id", value).mapInArrow(run, "a bigint, b bigint")


def agreeing_signatures(ids: np.ndarray, values: list[bytes], own: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Links between rows whose signatures agree in enough slots, as few as connect them."""
    rows = np.frombuffer(b"".join(values), np.uint8).reshape(len(ids), -1)
    groups, found = Groups(len(ids)), []
    for i in range(len(ids) - 1):
        for j in (np.flatnonzero((rows[i + 1 :] == rows[i]).sum(1) >= least) + i + 1).tolist():
            if groups.join(i, j):
                found.append((int(ids[i]), int(ids[j])))
    return found


def similar_sets(ids: np.ndarray, values: list[bytes], own: np.ndarray, similar: int) -> list[tuple[int, int]]:
    """Links between rows whose full sets are similar enough, as few as connect them."""
    sizes = np.array([len(v) // 8 for v in values])
    at = np.concatenate([[0], np.cumsum(sizes)])
    names, shingle = np.unique(np.frombuffer(b"".join(values), np.uint64), return_inverse=True)
    marked = np.zeros(len(names), bool)
    groups, found = Groups(len(ids)), []
    for i in range(len(ids) - 1):
        mine = shingle[at[i] : at[i + 1]]
        marked[mine] = True
        common = np.add.reduceat(marked[shingle[at[i + 1] :]], at[i + 1 : -1] - at[i + 1], dtype=np.int64)
        marked[mine] = False
        close = 100 * common >= similar * (sizes[i] + sizes[i + 1 :] - common)
        for j in (np.flatnonzero(close) + i + 1).tolist():
            if groups.join(i, j):
                found.append((int(ids[i]), int(ids[j])))
    return found


def digest(shingles: np.ndarray) -> bytes:
    """Sixteen bytes that tell one set from another."""
    return b"".join(flat.mix(shingles + np.uint64(salt)).sum(dtype=np.uint64).tobytes() for salt in (1, 2))


def with_sets(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace each text by ``shingles``, the sorted hashes of its set, and their ``content`` digest."""

    def compute(batch: pa.RecordBatch):
        for part, data, at in flat.chunks(batch, text):
            sets = shingle_sets(data, at)
            yield part, [pa.array(map(digest, sets), pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())]

    return add_columns(df, "content binary, shingles binary", compute).drop(text)


def groups_of(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked from a similarity of ``similar`` per cent on.

    Null and empty texts have no shingles and are groups of their own.  Rows that share an id
    are versions of one document, which is in a group with all that is near to one of them;
    rows without an id have no group.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(with_signatures(docs).drop("text"), "signatures")
    sets = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("content", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    )
    sets = stored(sets, "distinct-sets")
    keys = sets.select(
        "id", F.explode(F.array(*[F.xxhash64(F.lit(k), F.substring("signature", k * BAND + 1, BAND)) for k in range(BANDS)])).alias("bucket")
    )
    # Buckets with the same members are one bucket.
    buckets = (
        keys.groupBy("bucket").agg(F.count("*").alias("size"), F.sum(F.xxhash64("id") / 1024).alias("members")).where("size > 1")
        .groupBy("size", F.round("members").alias("members")).agg(F.min("bucket").alias("bucket"))
    )
    dealt = meeting_blocks(keys, buckets, "bucket", BUCKET_BLOCK).join(sets.select("id", "signature"), "id")
    dealt = dealt.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "id")
    families = components(linked(dealt, "bucket", "signature", partial(agreeing_signatures, least=agreeing_slots(similar))), "a", "b")
    families = families.union(families.select("component", "component").distinct()).toDF("id", "family")
    members = stored(families.join(sets.select("id", "n_shingles", "content"), "id"), "families")

    sizes = members.groupBy("family").agg(F.sum("n_shingles").alias("size"))
    texts = docs.join(members.select(F.col("id").alias("doc_id"), "family").distinct(), "doc_id")
    full = with_sets(texts).withColumnRenamed("doc_id", "id")
    full = full.join(members.select("id", "content").distinct(), ["id", "content"], "left_semi").dropDuplicates(["id", "content"])
    dealt = meeting_blocks(full, sizes, "family", FAMILY_BLOCK)
    groups = components(linked(dealt, "family", "shingles", partial(similar_sets, similar=similar)), "a", "b")

    sets = sets.select("content", "n_shingles", "id").join(groups, "id", "left")
    sets = sets.select("content", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    found = signed.drop("signature").join(sets, ["content", "n_shingles"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, and whether it is the one that stays."""
    found = groups_of(documents(spark, folder))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, columns unchanged; rows without an id stay.

    Of several rows with the id that stays, the longest does.
    """
    found = groups_of(docs, COPY).where("doc_id = component_id").select("doc_id").distinct()
    versions = Window.partitionBy("doc_id").orderBy(F.length("text").desc_nulls_last(), F.xxhash64("text"))
    kept = docs.join(found, "doc_id", "left_semi").withColumn("version__", F.row_number().over(versions))
    return kept.where("version__ = 1").drop("version__").unionByName(docs.where("doc_id is null"))
