"""Forecasts from the usual course of a day.

The training counts of the same time of day, and of the times close to it, are
averaged over all days. That takes out the noise which makes yesterday's count a
poor forecast, and keeps the rise and fall over the day which a plain mean lacks.
The course is then scaled to the last day of training, since weekends are quieter
than working days. Counts far above the usual ones are cut first: a flood of
requests says nothing about the next day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions import timecols as T
from logpulse.operators.timeseries import dense_range

BUCKET_S = 300
SMOOTH_S = 5400    # counts up to this much earlier or later in the day are averaged
SPIKE_TIMES = 3    # a count above this many times the usual one, and this many more, is cut
_DAY_S = 86_400


def bucket_counts(timed: DataFrame, bucket_s: int = BUCKET_S) -> DataFrame:
    """Lines per site, ``dataset`` and bucket (``b``, epoch seconds), and the latest second of each."""
    return timed.groupBy("site_id", "dataset", T.bucket_epoch("ts", bucket_s).alias("b")).agg(
        F.count(F.lit(1)).alias("lines"), F.max(T.epoch_s("ts")).alias("latest")
    )


def profile(train: DataFrame, bucket_s: int = BUCKET_S, smooth_s: int = SMOOTH_S) -> DataFrame:
    """Per site and ``slot`` (second of the UTC day): ``forecast``, the mean count around that time.

    Buckets without lines count as zero from a site's first training bucket to its
    last. Times of day that the training never reached take the site's mean.
    """
    span = train.groupBy("site_id").agg(F.min("b").alias("lo"), F.max("b").alias("hi"), F.sum("lines").alias("all"))
    slot = F.pmod("b", F.lit(_DAY_S))
    slots = span.select("*", F.explode(F.sequence(*[F.lit(x).cast("long") for x in (0, _DAY_S - bucket_s, bucket_s)])).alias("slot"))
    # How often the training passed each time of day follows from its first and last bucket.
    passes = F.floor((F.col("hi") - F.col("slot")) / _DAY_S) - F.ceil((F.col("lo") - F.col("slot")) / _DAY_S) + 1
    summed = train.groupBy("site_id", slot.alias("slot")).agg(F.sum("lines").alias("lines"))
    daily = slots.withColumn("days", passes).join(summed, ["site_id", "slot"], "left")
    # The day closes on itself: the slots before midnight are close to those after it.
    turned = daily.withColumn("at", F.explode(F.array(*[F.col("slot") + k * _DAY_S for k in (-1, 0, 1)])))
    near = Window.partitionBy("site_id").orderBy("at").rangeBetween(-smooth_s, smooth_s)
    usual = (F.col("all") * bucket_s / (F.col("hi") - F.col("lo") + bucket_s)).alias("usual")
    return (
        turned.select("site_id", "slot", "at", usual, F.sum(F.coalesce("lines", F.lit(0))).over(near).alias("lines"), F.sum("days").over(near).alias("days"))
        .where("at = slot")
        .select("site_id", "slot", F.when(F.col("days") > 0, F.col("lines") / F.col("days")).otherwise(F.col("usual")).alias("forecast"))
    )


def without_spikes(train: DataFrame, usual: DataFrame) -> DataFrame:
    """Training counts cut to :data:`SPIKE_TIMES` times the ``usual`` profile and as many more; adds its ``forecast``."""
    known = train.withColumn("slot", F.pmod("b", F.lit(_DAY_S))).join(usual, ["site_id", "slot"])
    return known.withColumn("lines", F.least("lines", SPIKE_TIMES * (F.col("forecast") + 1)))


def expected(train: DataFrame, bucket_s: int = BUCKET_S) -> DataFrame:
    """Per site and ``slot``: the profile of a day like the last one of the training."""
    usual = profile(without_spikes(train, profile(train, bucket_s)).drop("forecast"), bucket_s)
    last = train.groupBy("site_id").agg(F.max("b").alias("hi"))
    day = without_spikes(train, usual).join(last, "site_id").where(F.col("b") > F.col("hi") - _DAY_S)
    level = usual.groupBy("site_id").agg(F.sum("forecast").alias("whole")).join(day.groupBy("site_id").agg(F.sum("lines").alias("seen")), "site_id")
    return usual.join(level, "site_id").select("site_id", "slot", (F.col("forecast") * F.col("seen") / F.col("whole")).alias("forecast"))


def forecast_after(counts: DataFrame, bucket_s: int = BUCKET_S) -> DataFrame:
    """Per site and bucket after its training lines, up to its last test line: the forecast and what came.

    ``counts`` as of :func:`bucket_counts`, datasets ``train`` and ``test``.
    ``yesterday`` is the training count whole days earlier, as late as there is one.
    """
    train, test = (counts.where(F.col("dataset") == d) for d in ("train", "test"))
    ends = train.groupBy("site_id").agg(F.max("latest").alias("end")).join(test.groupBy("site_id").agg(F.max("b").alias("hi")), "site_id")
    spans = ends.withColumn("lo", F.floor(F.col("end") / bucket_s) * bucket_s + bucket_s)
    spine = dense_range(spans, ["site_id"], "lo", "hi", bucket_s, "b").join(ends.drop("hi"), "site_id")
    days_back = F.ceil((F.col("b") - F.col("end")) / _DAY_S)
    asked = spine.select("site_id", "b", (F.col("b") - days_back * _DAY_S).alias("then"), F.pmod("b", F.lit(_DAY_S)).alias("slot"))
    return (
        asked.join(test.select("site_id", "b", F.col("lines").alias("requests")), ["site_id", "b"], "left")
        .join(train.select("site_id", F.col("b").alias("then"), F.col("lines").alias("yesterday")), ["site_id", "then"], "left")
        .join(expected(train, bucket_s), ["site_id", "slot"])
        .select("site_id", F.timestamp_seconds("b").alias("bucket_start"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("requests", "yesterday")], "forecast")
    )
