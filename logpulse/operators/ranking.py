"""The first rows of each key in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LIMIT_UP_TO = "spark.sql.optimizer.windowGroupLimitThreshold"


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int, rank: str) -> DataFrame:
    """The ``n`` first rows of every key by ``order``, with their place from 1 as ``rank``.

    Spark plans a ``row_number() <= n`` filter as a limit per key and input
    partition before the shuffle, so at most ``n`` rows of a key and partition
    ever move, however hot the key. It does so only for ``n`` up to a session
    setting, which is raised to ``n`` when it is lower.
    """
    conf = df.sparkSession.conf
    if int(conf.get(_LIMIT_UP_TO, "1000")) < n:
        conf.set(_LIMIT_UP_TO, str(n))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, place).where(F.col(rank) <= n)
