"""Reports on who a site reaches and with what, and the request table made safe to hand on."""

from __future__ import annotations

import hashlib
import hmac
import os
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.functions import status as S
from logpulse.functions import timecols as T
from logpulse.operators.page_cache import savings
from logpulse.session import prepare_session, scratch_path, small_side
from logpulse.sources.tables import load_table

REACH_DAYS = 7
SECRET_VARIABLE = "LOGPULSE_PSEUDONYM_SECRET"


def without_query(path: str = "dest_path") -> Column:
    """A request path up to its first ``?``."""
    return F.substring_index(path, "?", 1)


def endpoints(requests: DataFrame) -> DataFrame:
    """Requests, paths, clients, errors and bytes per site and endpoint.

    An endpoint is a path without its query, in which ``*`` stands for every
    segment that holds a digit. Repeated rows count each time.
    """
    endpoint = F.regexp_replace(without_query(), "[^/]*[0-9][^/]*", "*")
    found = requests.groupBy("site_id", endpoint.alias("endpoint")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("dest_path").alias("paths"),
        F.count_distinct("request_src").alias("clients"),
        F.count_if(S.is_error("status")).alias("errors"),
        F.sum("bytes").alias("bytes"),
    )
    share = lambda part, whole: 100.0 * part / whole
    return found.select(
        "site_id", "endpoint", "requests", share(F.col("requests"), F.sum("requests").over(Window.partitionBy("site_id"))).alias("share_pct"),
        "paths", "clients", "errors", share(F.col("errors"), F.col("requests")).alias("error_pct"), "bytes",
    )


def audience(requests: DataFrame, sites: DataFrame, reach_days: int = REACH_DAYS) -> DataFrame:
    """Per site and local date: ``clients``, ``new_clients`` and ``reached`` within ``reach_days``.

    Rows are first reduced to one per client and date. A client then counts as
    reached from a date on until it has stayed away for ``reach_days``, so only its
    comings and goings are summed, not every date on which it counts.
    """
    offsets = small_side(sites.groupBy("site_id").agg(F.first("utc_offset_s").alias("utc_offset_s")))
    seen = requests.where("ts is not null and request_src is not null").select("site_id", "request_src", "ts").join(offsets, "site_id", "left")
    date = T.local_date("ts", F.coalesce("utc_offset_s", F.lit(0)))
    days = seen.select("site_id", "request_src", date.alias("local_date")).distinct()
    by_date = Window.partitionBy("site_id", "request_src").orderBy("local_date")
    before, after = F.lag("local_date").over(by_date), F.lead("local_date").over(by_date)
    away = lambda days: F.coalesce(days >= reach_days, F.lit(True)).cast("long")
    days = days.select(
        "site_id", "local_date", before.isNull().cast("long").alias("is_new"),
        away(F.date_diff("local_date", before)).alias("comes"), away(F.date_diff(after, "local_date")).alias("goes"),
    )
    dates = days.groupBy("site_id", "local_date").agg(
        F.count(F.lit(1)).alias("clients"), F.sum("is_new").alias("new_clients"), F.sum("comes").alias("comes"), F.sum("goes").alias("goes")
    )
    # From here on there is one row per site and date.
    span = dates.groupBy("site_id").agg(F.min("local_date").alias("first"), F.max("local_date").alias("last"))
    every = span.select("site_id", F.explode(F.sequence("first", "last")).alias("local_date"))
    left = dates.select("site_id", F.date_add("local_date", reach_days).alias("local_date"), F.col("goes").alias("gone"))
    count = lambda c: F.coalesce(c, F.lit(0))
    running = Window.partitionBy("site_id").orderBy("local_date")
    return (
        every.join(dates.drop("goes"), ["site_id", "local_date"], "left")
        .join(left, ["site_id", "local_date"], "left")
        .select(
            "site_id", "local_date", count("clients").alias("clients"), count("new_clients").alias("new_clients"),
            F.sum(count("comes") - count("gone")).over(running).alias("reached"),
        )
    )


def pseudonym(secret: str):
    """A function from a text column to keyed digests: equal texts, equal pseudonyms.

    Without the secret no list of hosts leads back to them. It travels inside the
    function, so neither plans nor event logs show it.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def keyed(hosts: pd.Series) -> pd.Series:
        known = {h: hmac.new(key, h.encode(), hashlib.sha256).hexdigest() for h in hosts.dropna().unique()}
        return hosts.map(known).astype(object).where(hosts.notna(), None)

    return keyed


def shareable(requests: DataFrame, secret: str) -> DataFrame:
    """Each request once, its host as a pseudonym and its path without the query."""
    once = requests.dropDuplicates(["request_id"])
    return once.select(
        "request_id", "site_id", pseudonym(secret)("request_src").alias("client"), "timestamp", "method",
        without_query().alias("dest_path"), "http_type", "status", "bytes",
    )


def endpoint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the endpoints that cause load or fail."""
    return endpoints(load_table(prepare_session(spark), data_dir, "requests"))


def cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the load that a page cache of five minutes would take off the servers."""
    return savings(load_table(prepare_session(spark), data_dir, "requests"))


def site_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and local day: its clients, the new ones, and those of the last seven days."""
    prepare_session(spark)
    found = audience(load_table(spark, data_dir, "requests"), load_table(spark, data_dir, "sites"))
    return found.withColumnRenamed("reached", "clients_7d")


def share_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the request table to hand on, and return it as written.

    The secret is read from the environment variable ``LOGPULSE_PSEUDONYM_SECRET``.
    Without one, this run makes its own and forgets it; its pseudonyms then fit no
    other export.
    """
    secret = os.environ.get(SECRET_VARIABLE) or secrets.token_hex(32)
    path = scratch_path(prepare_session(spark), "shared-requests")
    shareable(load_table(spark, data_dir, "requests"), secret).write.parquet(path)
    return spark.read.parquet(path)
