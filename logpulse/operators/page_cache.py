"""What a page cache in front of the servers would save.

Whether a response comes from the cache depends on when the stored one was
fetched, so each page's requests go in time order. Two facts keep that small. All
requests of a page in one instant count as one row. And after a pause as long as
a response stays fresh, the next request always reaches the server, whatever came
before. Most runs between such pauses are shorter than that, and only their first
request does; the few longer ones are followed in stretches over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions import timecols as T
from logpulse.operators.cooldown import last_before
from logpulse.session import checkpoint_root, spread_by

FRESH_S = 300
STRETCH_S = 86_400
_PAGE = ["site_id", "dest_path"]


def page_instants(requests: DataFrame) -> DataFrame:
    """Requests with a time, each once, summed per site, page and instant.

    ``dest_path`` is null for requests that no cache may answer. ``first_bytes`` is
    the size of the first response of the instant, ``t`` its time in seconds.
    """
    cacheable = (F.col("method") == "GET") & (F.col("status") == 200) & (F.col("dest_path") != "")
    once = requests.where("ts is not null").select(
        "request_id", "batch_id", "site_id", F.when(cacheable, F.col("dest_path")).alias("dest_path"), "ts", "bytes"
    ).dropDuplicates(["request_id"])
    return once.groupBy(*_PAGE, "ts").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").alias("bytes"),
        F.min_by("bytes", F.struct("batch_id", "request_id")).alias("first_bytes"),
    ).withColumn("t", F.unix_micros("ts") / 1_000_000)


def fetches(instants: DataFrame, fresh_s: int = FRESH_S, stretch_s: int = STRETCH_S) -> DataFrame:
    """Add ``fetched``: whether the first request of the instant reaches the server and renews the stored response."""
    by_time = Window.partitionBy(*_PAGE).orderBy("t")
    pages = instants.where("dest_path is not null")
    pause = F.col("t") - F.lag("t").over(by_time)
    runs = pages.withColumn("begins", F.when(F.coalesce(pause >= fresh_s, F.lit(True)), F.col("t")))
    runs = runs.withColumn("run", F.max("begins").over(by_time)).drop("begins")
    runs = runs.withColumn("long", F.max("t").over(Window.partitionBy(*_PAGE, "run")) - F.col("run") >= fresh_s)
    checkpoint_root(instants.sparkSession)
    runs = runs.checkpoint()
    short = runs.where("not long").withColumn("fetched", F.col("t") == F.col("run"))

    followed = runs.where("long").withColumn("stretch", F.floor(F.col("t") / stretch_s))
    kept = instants.columns
    before = last_before(followed.select(*_PAGE, "stretch", "t"), _PAGE, stretch_s, fresh_s)

    def follow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        times, last = pdf["t"].to_numpy(), pdf["last_s"].iloc[0]
        fetched = np.zeros(len(times), bool)
        k = 0 if np.isnan(last) else int(np.searchsorted(times, last + fresh_s))
        while k < len(times):
            fetched[k] = True
            k = int(np.searchsorted(times, times[k] + fresh_s))
        return pdf[kept].assign(fetched=fetched)

    known = spread_by(followed.join(before, [*_PAGE, "stretch"]), [*_PAGE, "stretch"]).groupBy(*_PAGE, "stretch")
    decided = known.applyInPandas(follow, short.select(*kept, "fetched").schema)
    return short.select(*kept, "fetched").unionByName(decided)


def savings(requests: DataFrame, fresh_s: int = FRESH_S, stretch_s: int = STRETCH_S) -> DataFrame:
    """Per site: ``requests``, those answered by the cache (``hits``), their bytes, and the busiest minute without and with it."""
    checkpoint_root(requests.sparkSession)
    instants = page_instants(requests).checkpoint()
    cached = fetches(instants, fresh_s, stretch_s)
    passed = instants.where("dest_path is null").withColumns({"hits": F.lit(0), "saved": F.lit(0)})
    answered = cached.withColumns(
        {
            "hits": F.col("requests") - F.col("fetched").cast("int"),
            "saved": F.col("bytes") - F.when(F.col("fetched"), F.coalesce("first_bytes", F.lit(0))).otherwise(0),
        }
    ).drop("fetched")
    minutes = passed.unionByName(answered).groupBy("site_id", T.minute_of("ts").alias("minute")).agg(
        *[F.sum(c).alias(c) for c in ("requests", "hits", "saved")]
    )
    return minutes.groupBy("site_id").agg(
        F.sum("requests").alias("requests"),
        F.sum("hits").alias("hits"),
        (100.0 * F.sum("hits") / F.sum("requests")).alias("hit_pct"),
        F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_bytes"),
        F.max("requests").alias("peak_before"),
        F.max(F.col("requests") - F.col("hits")).alias("peak_after"),
    )
