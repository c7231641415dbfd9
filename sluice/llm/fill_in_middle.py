"""Rearranging documents so that a model learns to fill in a missing middle.

A text is cut at two of its unit borders (by default lines), and its parts are written in
the order prefix, suffix, middle or suffix, prefix, middle, each after its mark.  The cuts
are found in an indexable skip list over the units: express lanes join ever more units into
one step, and each step knows how many units, code points and bytes it passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.flat import chunks
from sluice.llm.frames import add_columns, documents, sha256_hex

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentage of the texts that are rearranged, and of these with the suffix first.
REARRANGED, SUFFIX_FIRST = 100, 50
SEED = 7
#: Steps of one lane that the lane above joins into one.
STRIDE = 8


class SkipList:
    """An indexable skip list over units with given widths; finds many ranks at once."""

    def __init__(self, widths: np.ndarray):
        """``widths`` has a row for each unit and a column for each kind of width."""
        lane = np.column_stack([np.ones(len(widths), np.int64), widths])
        self.lanes = [lane]
        while len(lane) > STRIDE:
            lane = np.add.reduceat(lane, np.arange(0, len(lane), STRIDE), axis=0)
            self.lanes.append(lane)

    def before(self, ranks: np.ndarray) -> np.ndarray:
        """For each rank, the widths that the units before it add up to."""
        passed = np.zeros((len(ranks), self.lanes[0].shape[1]), np.int64)
        at = np.zeros(len(ranks), np.int64)
        for lane in reversed(self.lanes):
            moving = np.arange(len(ranks))
            while len(moving):
                moving = moving[at[moving] < len(lane)]
                step = lane[at[moving]]
                fits = passed[moving, 0] + step[:, 0] <= ranks[moving]
                moving = moving[fits]
                passed[moving] += step[fits]
                at[moving] += 1
            at *= STRIDE
        return passed[:, 1:]


def line_ends(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Byte positions after each line; a text's last line needs no line break."""
    ends = np.flatnonzero(data == 0x0A) + 1
    return np.union1d(ends, at[1:][at[1:] > at[:-1]])


def cut(data: np.ndarray, at: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines of each text, and code points and bytes before its start, both cuts and its end."""
    ends = line_ends(data, at)
    starts = np.concatenate([np.zeros(1, np.int64), ends[:-1]])[: len(ends)]
    points = np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64) if len(ends) else starts
    units = SkipList(np.column_stack([points, ends - starts]))
    first = np.searchsorted(ends, at, "right")
    n = np.diff(first)
    chosen = np.sort(draws % (n + 1)[:, None], axis=1) + first[:-1, None]
    ranks = np.column_stack([first[:-1], chosen, first[1:]])
    places = units.before(ranks.ravel()).reshape(*ranks.shape, 2)
    return n, places[:, :, 0], places[:, :, 1]


def rearranged(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list]]:
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    for part, data, at in chunks(batch):
        draws = part.column("draws").flatten().to_numpy().reshape(-1, 4)
        n, points, places = cut(data, at, draws[:, :2])
        flat, texts, forms = data.tobytes(), [], []
        for (start, one, two, end), draw in zip(places.tolist(), draws.tolist()):
            text = flat[start:end]
            if not text or draw[2] % 100 >= REARRANGED or any(m in text for m in marks):
                forms.append("plain")
                texts.append(text)
                continue
            prefix, middle, suffix = marks[0] + flat[start:one], marks[2] + flat[one:two], marks[1] + flat[two:end]
            first = draw[3] % 100 < SUFFIX_FIRST
            forms.append("spm" if first else "psm")
            texts.append(suffix + prefix + middle if first else prefix + suffix + middle)
        plain = np.array([f == "plain" for f in forms], bool)
        lengths = [pa.array(np.diff(points[:, k : k + 2], axis=1)[:, 0], mask=plain) for k in (0, 1)]
        yield part, [pa.array(texts, pa.binary()).cast(pa.string()), n, forms, *lengths]


def with_middle_last(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Rewrite ``text`` and add ``n`` (lines), ``form``, ``prefix_chars`` and ``middle_chars``.

    ``form`` is ``psm`` or ``spm`` for the order of the parts, or ``plain`` for texts left as
    they are: empty ones, null ones (which become empty) and those that contain a mark.  The
    cuts depend on ``doc_id`` and the seed alone; rows without an id share theirs.  Columns
    with the names of the new ones are replaced, all others are kept.
    """
    new = ("text", "n", "form", "prefix_chars", "middle_chars")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)])
    others = F.struct(*[F.col(c) for c in docs.columns if c.lower() not in new])
    rows = docs.select(others.alias("row"), "text", draws.alias("draws"))
    found = add_columns(rows, "text string, n long, form string, prefix_chars long, middle_chars long", rearranged)
    return found.select("row.*", *new)


def restored(text: Column, form: Column) -> Column:
    """The text as it was before ``with_middle_last``."""
    parts = F.split(text, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    in_order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    original = text
    for name, places in in_order.items():
        original = F.when(form == name, F.concat(*[F.get(parts, F.lit(k)) for k in places])).otherwise(original)
    return original


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document was cut, and digests of its new text and of the text rebuilt from it."""
    found = with_middle_last(documents(spark, folder))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        sha256_hex(F.col("text")).alias("output_sha256"),
        sha256_hex(restored(F.col("text"), F.col("form"))).alias("restored_sha256"),
    )
