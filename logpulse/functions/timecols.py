"""Time arithmetic on epoch seconds.

Everything here is independent of the session time zone: instants are turned
into epoch seconds, shifted by an explicit UTC offset where local time matters,
and turned back into instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_s(ts="ts") -> Column:
    """Whole epoch seconds of an instant (floor)."""
    return F.unix_seconds(_col(ts))


def second_of(ts="ts") -> Column:
    """The instant truncated to its whole UTC second."""
    return F.timestamp_seconds(epoch_s(ts))


def bucket_epoch(ts, width_s, offset_s=None) -> Column:
    """Start (epoch seconds) of the left-closed bucket holding ``ts``.

    Buckets are ``width_s`` seconds wide and aligned so that a boundary falls on
    local midnight at ``offset_s`` seconds east of UTC (UTC midnight when None).
    """
    w = width_s if isinstance(width_s, Column) else F.lit(int(width_s))
    if offset_s is None:
        return F.floor(epoch_s(ts) / w).cast("long") * w
    off = _col(offset_s).cast("long") if isinstance(offset_s, (str, Column)) else F.lit(int(offset_s))
    return F.floor((epoch_s(ts) + off) / w).cast("long") * w - off


def bucket_start(ts, width_s, offset_s=None) -> Column:
    """The bucket start of :func:`bucket_epoch` as an instant."""
    return F.timestamp_seconds(bucket_epoch(ts, width_s, offset_s))


def minute_of(ts="ts") -> Column:
    """The instant truncated to its UTC minute."""
    return bucket_start(ts, 60)


def local_date(ts="ts", offset_s="utc_offset_s") -> Column:
    """Calendar date of ``ts`` on the clock ``offset_s`` seconds east of UTC."""
    return F.date_from_unix_date(F.floor((epoch_s(ts) + _col(offset_s)) / 86400).cast("int"))


def utc_date(ts="ts") -> Column:
    return F.date_from_unix_date(F.floor(epoch_s(ts) / 86400).cast("int"))


def local_wall_clock(ts="ts", offset_s="utc_offset_s", fmt="yyyy-MM-dd HH:mm:ss") -> Column:
    """``ts`` written in ``fmt`` as the wall clock at ``offset_s`` (session zone UTC)."""
    return F.date_format(F.timestamp_seconds(epoch_s(ts) + _col(offset_s)), fmt)


def offset_text(offset_s="utc_offset_s") -> Column:
    """An offset in seconds written as '+hh:mm' or '-hh:mm'."""
    o = _col(offset_s)
    a = F.abs(o)
    return F.format_string(
        "%s%02d:%02d", F.when(o < 0, F.lit("-")).otherwise(F.lit("+")), (a / 3600).cast("int"), ((a % 3600) / 60).cast("int")
    )
