"""String column expressions with the splitting rules of the log formats.

Log lines are split the way the original producers' readers split them: at
every delimiter, with trailing empty pieces dropped.  So an extra delimiter at
the end changes nothing, an empty last field vanishes, an empty text gives one
empty piece and a text made only of delimiters gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_META = set(".$|()[]{}^?*+\\")


def _quote(delimiter: str) -> str:
    """A Java regex matching ``delimiter`` literally (single characters stay fast)."""
    if len(delimiter) == 1:
        return "\\" + delimiter if delimiter in _REGEX_META else delimiter
    return "\\Q" + delimiter.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_fields(text: Column, delimiter: str) -> Column:
    """Split at every ``delimiter``, dropping trailing empty pieces; null stays null."""
    pattern = _quote(delimiter)
    stripped = F.regexp_replace(text, f"(?:{pattern})+\\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position``-th field, or null when the array is shorter."""
    return F.get(fields, position - 1)


def tokens(text: Column) -> Column:
    """Space-separated tokens: single spaces only, trailing empty tokens dropped."""
    return split_fields(text, " ")


def strip_one_cr(text: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(text, "\r\\z", "")


def first_word(text: Column) -> Column:
    """Text before the first space; the whole text when there is none."""
    return F.substring_index(text, " ", 1)


def snake_case(text: Column) -> Column:
    """``_`` between an ASCII lower-case letter and a following upper-case one, then lower-case."""
    return F.lower(F.regexp_replace(text, "([a-z])(?=[A-Z])", "$1_"))


def after_last(text: Column, char: str) -> Column:
    """Text after the last ``char``; the whole text when there is none."""
    return F.substring_index(text, char, -1)


def map_values(column: Column, mapping: dict[str, str]) -> Column:
    """The value ``mapping`` gives for ``column``, or null for anything else."""
    expr = None
    for key, value in mapping.items():
        expr = F.when(column == key, value) if expr is None else expr.when(column == key, value)
    return expr
