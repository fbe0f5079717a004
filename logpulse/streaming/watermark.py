"""The event-time watermark, evaluated per upload batch.

A row of upload batch ``k`` is late, and dropped, when its event time is older
than (the latest event time of all batches before ``k``) minus the delay;
untimed rows are dropped too. The latest times are carried from micro-batch to
micro-batch together with the upload batch that was read last, because a
trigger may end in the middle of one. So the outcome depends neither on how
many upload batches a trigger reads nor on where it cuts them.

Times are whole microseconds since 1970, so that no time zone of a session or
a process plays a part.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logpulse import config as C
from logpulse.session import small_side


class Latest(NamedTuple):
    """What the stream has seen: the latest time before upload batch ``batch``, and within it so far."""

    before_us: int | None = None
    batch: int | None = None
    within_us: int | None = None

    @property
    def overall_us(self) -> int | None:
        return _later(self.before_us, self.within_us)


LATEST = StructType([StructField(name, LongType()) for name in Latest._fields])
MARKS = StructType([StructField("_batch", LongType()), StructField("watermark_us", LongType())])


def _later(a: int | None, b: int | None) -> int | None:
    return max((x for x in (a, b) if x is not None), default=None)


def batch_maxima(df: DataFrame, batch_col: str = "batch_id", ts: str = "ts") -> list[tuple[int, int | None]]:
    """Each upload batch of a micro-batch with its latest time: as many small rows as uploads were read."""
    return [tuple(r) for r in df.groupBy(batch_col).agg(F.max(F.unix_micros(ts))).collect()]


def advance(latest: Latest, maxima: Iterable[tuple[int, int | None]], delay_s: int = C.WATERMARK_DELAY_S) -> tuple[dict[int, int | None], Latest]:
    """The watermark of each upload batch (null when nothing came before it), and what is carried on."""
    marks = {}
    for batch, top in sorted(maxima):
        if batch != latest.batch:
            latest = Latest(latest.overall_us, batch, None)
        marks[batch] = None if latest.before_us is None else latest.before_us - delay_s * 1_000_000
        latest = latest._replace(within_us=_later(latest.within_us, top))
    return marks, latest


def flag_late(df: DataFrame, marks: dict[int, int | None], *, batch_col: str = "batch_id", ts: str = "ts") -> DataFrame:
    """Add ``watermark``, ``untimed`` and ``late`` (timed rows older than their batch's watermark)."""
    table = df.sparkSession.createDataFrame(list(marks.items()), MARKS)
    joined = df.join(small_side(table), F.col(batch_col) == F.col("_batch"), "left").drop("_batch")
    late = F.coalesce(F.unix_micros(ts) < F.col("watermark_us"), F.lit(False))
    return joined.select(
        *df.columns, F.timestamp_micros("watermark_us").alias("watermark"), F.col(ts).isNull().alias("untimed"), late.alias("late")
    )
