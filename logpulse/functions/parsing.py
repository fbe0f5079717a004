"""Column expressions for access-log text.

These are the building blocks of :mod:`logpulse.operators.parse`; they are
plain Spark SQL expressions (regular expressions, casts, datetime parsing), so
parsing runs inside whole-stage code generation with no Python on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logpulse import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(value="value") -> Column:
    """The line without one trailing carriage return (CRLF files)."""
    v = _col(value)
    return F.when(v.endswith(F.lit("\r")), v.substr(F.lit(1), F.length(v) - 1)).otherwise(v)


def matches_line(value="value") -> Column:
    """True when the line matches the access-log grammar from its start."""
    return F.coalesce(_col(value).rlike(config.LINE_PATTERN), F.lit(False))


def line_group(value, idx: int) -> Column:
    """Capture group ``idx`` of the line grammar: 1 host, 2 time, 3 request, 4 status, 5 size."""
    return F.regexp_extract(_col(value), config.LINE_PATTERN, idx)


def request_method(request="request") -> Column:
    """Upper-cased HTTP method at the start of the request text, or ''."""
    return F.upper(F.regexp_extract(_col(request), config.REQUEST_PATTERN, 1))


def request_path(request="request") -> Column:
    """The non-space run after the method, or '' when there is no method or path."""
    return F.regexp_extract(_col(request), config.REQUEST_PATTERN, 2)


def request_protocol(request="request") -> Column:
    """Upper-cased HTTP/<d>.<d> right after the path, or ''."""
    return F.upper(F.regexp_extract(_col(request), config.REQUEST_PATTERN, 3))


def size_to_bytes(size="size_text") -> Column:
    """Byte count of a size field: '-' and junk give 0; signed 64-bit integers are kept.

    Only an optional sign followed by ASCII digits counts as a number, and it
    must fit in 64 bits; '-', 'n/a', '1.5' or an overflowing value give 0.
    """
    s = _col(size)
    return (
        F.when(s.rlike(r"^[+-]?[0-9]+$"), F.coalesce(s.try_cast("bigint"), F.lit(0).cast("bigint")))
        .otherwise(F.lit(0).cast("bigint"))
    )


def status_to_int(status_text="status_text") -> Column:
    """The status digits as an int; null when the value exceeds the int range."""
    return _col(status_text).try_cast("int")


def parse_log_time(text="timestamp") -> Column:
    """The UTC instant of a log time text such as '01/Jul/1995:00:00:01 -0400'.

    Accepts one- or two-digit days, month abbreviations in any case and offsets
    written '+hhmm' or '+hh:mm'. Malformed text and impossible dates (31 Feb)
    give null.
    """
    t = _col(text)
    return F.when(
        t.rlike(config.TIME_PATTERN), F.try_to_timestamp(t, F.lit(config.TIME_FORMAT))
    )


def log_time_offset_s(text="timestamp", ts="ts") -> Column:
    """UTC offset, in seconds, written at the end of the time text; null when ``ts`` is null."""
    t = _col(text)
    pat = r"([+-])(\d{2}):?(\d{2})$"
    sign = F.when(F.regexp_extract(t, pat, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    secs = F.regexp_extract(t, pat, 2).cast("int") * 3600 + F.regexp_extract(t, pat, 3).cast("int") * 60
    return F.when(_col(ts).isNotNull(), (sign * secs).cast("int"))


def path_segment(path="file_path", idx: int = 1) -> Column:
    """The ``idx``-th (0-based) '/'-separated segment of a file path."""
    return F.split(_col(path), "/").getItem(idx)
