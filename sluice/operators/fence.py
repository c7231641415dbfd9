"""An optimizer fence for wide per-row parses.

Catalyst pushes filters below projections by substituting the projected
expressions into the filter.  For a parse that builds many columns from one
split, that copies the split (and every higher-order function built on it) into
the filter many times over.  ``fence`` re-emits each row through a one-element
``inline`` generator: later filters then read the parsed columns instead of
re-deriving them, at the cost of one struct per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, with later filters kept above this point."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
