"""Request-line and request-parameter expressions of access logs.

Parameters come from the URL's query string and from the body, in that order,
and later keys overwrite earlier ones.  Nothing is percent-decoded or trimmed.
A query exists only after a ``?`` that is not the URL's first character.  Each
part is split at ``&`` and each segment at ``=`` with trailing empty pieces
dropped: the key is the first piece, the value the second or ``""``.  A segment
made only of ``=`` characters has no key at all, which makes the whole request
invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import split_fields


def request_method(request: Column) -> Column:
    """Token 1 of the request line, or null with fewer than two tokens."""
    parts = split_fields(request, " ")
    return F.when(F.size(parts) >= 2, F.get(parts, 0))


def request_url(request: Column) -> Column:
    """Token 2 of the request line (query string kept), or null with fewer than two tokens."""
    parts = split_fields(request, " ")
    return F.when(F.size(parts) >= 2, F.get(parts, 1))


def _query(url: Column) -> Column:
    at = F.locate("?", url)
    return F.when(at > 1, F.substring(url, at + 1, 2_147_483_647))


def _segments(part: Column) -> Column:
    """``&``-separated segments of one part; no segments when the part is null."""
    return F.coalesce(split_fields(part, "&"), F.array().cast("array<string>"))


def param_segments(url: Column, body: Column) -> Column:
    """All parameter segments: the query's, then the body's unless it is ``-``."""
    body_part = F.when(body != "-", body)
    return F.concat(_segments(_query(url)), _segments(body_part))


def add_request_params(
    df: DataFrame, url: str, body: str, out: str = "requestAttr", bad: str = "bad_param"
) -> DataFrame:
    """Add the parameter map ``out`` and the flag ``bad`` (a segment made only of ``=``).

    The work is staged over columns so that each segment is split once and the
    last-wins check reads a materialised array instead of recomputing it.
    ``out`` is null when ``bad`` is true.
    """
    pieces = df.withColumn(
        "_param_pieces",
        F.transform(param_segments(F.col(url), F.col(body)), lambda s: split_fields(s, "=")),
    )
    entries = pieces.withColumn(
        bad, F.exists("_param_pieces", lambda p: F.size(p) == 0)
    ).withColumn(
        "_param_entries",
        F.transform(
            "_param_pieces",
            lambda p: F.struct(F.get(p, 0).alias("k"), F.coalesce(F.get(p, 1), F.lit("")).alias("v")),
        ),
    )
    listed = F.col("_param_entries")
    last_wins = F.filter(
        listed,
        lambda e, i: ~F.exists(
            F.slice(listed, i + 2, F.greatest(F.size(listed) - i - 1, F.lit(0))),
            lambda later: later["k"] == e["k"],
        ),
    )
    return entries.withColumn(out, F.when(~F.col(bad), F.map_from_entries(last_wins))).drop(
        "_param_pieces", "_param_entries"
    )
