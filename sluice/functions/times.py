"""Time parsing and bucket naming.

Access logs carry ``dd/MMM/yyyy:HH:mm:ss +hhmm`` and the offset is honoured.
Service logs carry ``yyyy-MM-dd HH:mm:ss`` (sometimes without the space after
the day) in the site's local zone.  Parsing is strict: other layouts and
impossible dates or times give null instead of rolling over.  Instants become
epoch milliseconds.  Bucket names format an instant in a given zone, and none of
these expressions depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Asia/Shanghai"
HOUR_MS = 3_600_000

_ACCESS_LAYOUT = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"
_SERVICE_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ?[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def access_log_millis(text: Column) -> Column:
    """Epoch milliseconds of an access-log time such as ``15/Sep/2020:14:56:14 +0800``."""
    parsed = F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    return F.when(text.rlike(_ACCESS_LAYOUT), F.unix_millis(parsed))


def service_log_millis(text: Column, zone: str = LOCAL_ZONE) -> Column:
    """Epoch milliseconds of a service-log time, read as wall-clock time in ``zone``.

    Both ``2020-09-15 12:01:20`` and ``2020-09-1512:01:20`` are accepted.
    """
    spaced = F.regexp_replace(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([0-9])", "$1 $2")
    parsed = F.try_to_timestamp(
        F.concat(spaced, F.lit(" " + zone)), F.lit("yyyy-MM-dd HH:mm:ss VV")
    )
    return F.when(text.rlike(_SERVICE_LAYOUT), F.unix_millis(parsed))


def local_wall_time(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """The wall-clock time of ``instant`` in ``zone``, as a zone-less timestamp."""
    utc_wall = F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def bucket_name(instant: Column, pattern: str, zone: str = LOCAL_ZONE) -> Column:
    """Format an instant in ``zone`` with a datetime ``pattern`` such as ``yyyy/MMdd/HH``."""
    return F.date_format(local_wall_time(instant, zone), pattern)


def millis_bucket_name(millis: Column, pattern: str, zone: str = LOCAL_ZONE) -> Column:
    """``bucket_name`` of an instant given in epoch milliseconds."""
    return bucket_name(F.timestamp_millis(millis), pattern, zone)


def hour_floor(millis: Column) -> Column:
    """The start of the UTC hour holding an epoch-millisecond instant, as a timestamp."""
    return F.timestamp_millis(millis - F.pmod(millis, F.lit(HOUR_MS)))


def hour_floor_ts(instant: Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MS * 1000)))


def hour_partitions(instant: Column, zone: str = LOCAL_ZONE) -> list[Column]:
    """``year`` (yyyy), ``mmdd`` (MMdd) and ``hour`` (HH) partition values in ``zone``."""
    local = local_wall_time(instant, zone)
    return [
        F.date_format(local, "yyyy").alias("year"),
        F.date_format(local, "MMdd").alias("mmdd"),
        F.date_format(local, "HH").alias("hour"),
    ]
