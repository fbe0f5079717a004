"""Status-code labels.

All labels look at the first character of the status written as a decimal
number, so 42 counts as a client error and 4000 too; a null status is never an
error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_digit(status="status") -> Column:
    """First character of the status's decimal text (null for a null status)."""
    return F.substring(_col(status).cast("string"), 1, 1)


def is_client_error(status="status") -> Column:
    return F.coalesce(first_digit(status) == F.lit("4"), F.lit(False))


def is_server_error(status="status") -> Column:
    return F.coalesce(first_digit(status) == F.lit("5"), F.lit(False))


def is_error(status="status") -> Column:
    """True when the status text starts with 4 or 5."""
    return F.coalesce(first_digit(status).isin("4", "5"), F.lit(False))


def is_ok_2xx(status="status") -> Column:
    """True when the status text starts with 2 (the log view's notion of success)."""
    return F.coalesce(first_digit(status) == F.lit("2"), F.lit(False))


def status_type(status="status") -> Column:
    """'4xx Client Error', '5xx Server Error' or 'Success' (everything else, null too)."""
    d = first_digit(status)
    return (
        F.when(d == "4", F.lit("4xx Client Error"))
        .when(d == "5", F.lit("5xx Server Error"))
        .otherwise(F.lit("Success"))
    )


def status_type_rank(status_type_col="status_type") -> Column:
    """Display order of the status-type series: success first."""
    t = _col(status_type_col)
    return (
        F.when(t == "Success", F.lit(1))
        .when(t == "4xx Client Error", F.lit(2))
        .when(t == "5xx Server Error", F.lit(3))
    )


def status_class(status="status") -> Column:
    """'2xx', '3xx', '4xx', '5xx' or 'other' (null, 1xx, 0 and the like)."""
    d = first_digit(status)
    return F.when(d.isin("2", "3", "4", "5"), F.concat(d, F.lit("xx"))).otherwise(F.lit("other"))


def status_digit_class(status="status") -> Column:
    """First digit followed by 'xx' for any status, so 1xx has its own group."""
    return F.concat(first_digit(status), F.lit("xx"))
