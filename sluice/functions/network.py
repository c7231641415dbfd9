"""Client address expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.text import split_fields

_INTEGER = r"^[+-]?[0-9]+\z"


def ip_to_long(ip_text: Column) -> Column:
    """Dotted IP text as a 64-bit number: ``p1<<24 | p2<<16 | p3<<8 | p4``.

    The parts are ORed in 64-bit arithmetic without a range check, so
    ``0.0.1.256`` gives 256 and ``300.1.1.1`` gives 5033230593.  Text without
    exactly four dot-separated parts gives 0; four parts of which one is not a
    decimal integer give null, which the cleaning job treats as a bad address.
    """
    parts = split_fields(ip_text, ".")
    values = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    all_integers = F.forall(parts, lambda p: p.rlike(_INTEGER))
    combined = (
        F.shiftleft(values[0], 24)
        .bitwiseOR(F.shiftleft(values[1], 16))
        .bitwiseOR(F.shiftleft(values[2], 8))
        .bitwiseOR(values[3])
    )
    return (
        F.when(ip_text.isNull(), F.lit(None).cast("bigint"))
        .when(F.size(parts) != 4, F.lit(0).cast("bigint"))
        .when(all_integers, combined)
    )
