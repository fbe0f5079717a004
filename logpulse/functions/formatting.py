"""Display labels of the dashboard tiles.

Numbers are printed with fixed decimals rounded half-even from the exact
binary value of the double (Python's fixed-point formatting). The JVM's formatter
rounds the shortest decimal representation half-up instead (0.125 -> 0.13,
2.675 -> 2.68), so the fixed-decimal text is produced by a vectorised pandas
UDF. Labels are built only on per-site summaries, never per request.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@pandas_udf(StringType())
def _fixed(values: pd.Series, decimals: pd.Series) -> pd.Series:
    return pd.Series(
        [None if pd.isna(v) else f"{v:.{int(d)}f}" for v, d in zip(values, decimals)], dtype=object
    )


def fixed(x, decimals: int) -> Column:
    """``x`` with ``decimals`` fixed decimals, rounded half-even from its exact value."""
    return _fixed(_col(x).cast("double"), F.lit(decimals))


def bandwidth_label(bytes_per_s) -> Column:
    """'<x> MB/s' above 1024², '<x> KB/s' above 1024, else '<x> B/s'; two decimals, strict bounds."""
    b = _col(bytes_per_s).cast("double")
    mb, kb = float(1024 * 1024), 1024.0
    value = F.when(b > mb, b / mb).when(b > kb, b / kb).otherwise(b)
    unit = F.when(b > mb, F.lit(" MB/s")).when(b > kb, F.lit(" KB/s")).otherwise(F.lit(" B/s"))
    return F.concat(fixed(value, 2), unit)


def thousands(n) -> Column:
    """An integer with comma thousands separators ('12,345')."""
    return F.format_number(_col(n).cast("long"), 0)
