"""Reports for people on call: outages, who is behind a traffic spike, and what clients did.

Each job first sums ``requests`` per site, minute and client. That sum is
combined before the shuffle, so a crawler with a tenth of all rows costs no
more than a quiet client; everything ordered works on the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse import config as C
from logpulse.functions import status as S
from logpulse.functions import timecols as T
from logpulse.operators.timeseries import fill_gaps
from logpulse.plans.capacity import spike_scores
from logpulse.session import prepare_session
from logpulse.sources.tables import load_table

IDLE_MINUTES = 30   # a longer pause ends a client's visit


def client_minutes(requests: DataFrame) -> DataFrame:
    """Per site, minute and client: ``requests`` and ``failed`` (5xx) ones."""
    return (
        requests.where(F.col("ts").isNotNull())
        .groupBy("site_id", T.minute_of("ts").alias("minute"), "request_src")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(S.is_server_error("status")).alias("failed"))
    )


def outages(requests: DataFrame, failed_pct: float = C.ERROR_ALERT_PCT) -> DataFrame:
    """Runs of consecutive minutes in which more than ``failed_pct`` percent of a site's requests failed."""
    clients = client_minutes(requests)
    minutes = clients.groupBy("site_id", "minute").agg(F.sum("requests").alias("requests"), F.sum("failed").alias("failed"))
    place = F.row_number().over(Window.partitionBy("site_id").orderBy("minute"))
    down = minutes.where(100 * F.col("failed") > failed_pct * F.col("requests")).withColumn("run", T.epoch_s("minute") / 60 - place)
    incidents = down.groupBy("site_id", "run").agg(
        F.min("minute").alias("started"),
        (F.max("minute") + F.expr("INTERVAL 1 MINUTE")).alias("ended"),
        F.sum("requests").alias("requests"),
        F.sum("failed").alias("failed"),
        F.max(100.0 * F.col("failed") / F.col("requests")).alias("peak_failed_pct"),
    )
    hit = clients.where("failed > 0").select("site_id", "minute", "request_src").join(down.select("site_id", "minute", "run"), ["site_id", "minute"])
    affected = hit.groupBy("site_id", "run").agg(F.count_distinct("request_src").alias("clients"))
    return incidents.join(affected, ["site_id", "run"]).drop("run")


def visits(requests: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Each client's requests at a site, divided where it paused for more than ``idle_minutes``."""
    row = F.struct("ts", "batch_id", "request_id", "dest_path")
    minutes = (
        requests.where("ts is not null and request_src is not null")
        .groupBy("site_id", "request_src", T.minute_of("ts").alias("minute"))
        .agg(
            F.min(row).alias("first"),
            F.max(row).alias("last"),
            F.count(F.lit(1)).alias("requests"),
            F.sum("bytes").alias("bytes"),
            F.count_if(S.is_error("status")).alias("errors"),
        )
    )
    by_time = Window.partitionBy("site_id", "request_src").orderBy("minute")
    pause = F.unix_micros("first.ts") - F.unix_micros(F.lag("last.ts").over(by_time))
    begun = minutes.withColumn("begins", F.coalesce(pause > idle_minutes * 60_000_000, F.lit(True)).cast("long"))
    return (
        begun.withColumn("visit_no", F.sum("begins").over(by_time))
        .groupBy("site_id", "request_src", "visit_no")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *[F.sum(c).alias(c) for c in ("requests", "bytes", "errors")],
        )
        .select(
            "site_id", "request_src", "visit_no", F.col("first.ts").alias("started"), F.col("last.ts").alias("ended"),
            "requests", "bytes", "errors", F.col("first.dest_path").alias("entry_path"), F.col("last.dest_path").alias("exit_path"),
        )
    )


def clients_of_spikes(requests: DataFrame) -> DataFrame:
    """Per site and spiking minute, each client's requests, share, and mean per minute in the hour before."""
    clients = client_minutes(requests).select("site_id", "minute", "request_src", "requests")
    sparse = clients.groupBy("site_id", "minute").agg(F.sum("requests").alias("request_count"))
    scored = spike_scores(fill_gaps(sparse, ["site_id"], "minute", 60, ["request_count"]), ("site_id",), "minute")
    # Each spike with the minutes of its history; the spiking one is 0 minutes back.
    spikes = scored.where("is_anomaly").select(
        "site_id", F.col("minute").alias("spike"), "z", "request_count", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("back")
    )
    spikes = spikes.withColumn("minute", F.timestamp_seconds(T.epoch_s("spike") - 60 * F.col("back")))
    now = F.col("back") == 0
    return (
        clients.join(spikes, ["site_id", "minute"])
        .groupBy("site_id", F.col("spike").alias("minute"), "request_src", "z", "request_count", "n")
        .agg(F.sum(F.when(now, F.col("requests"))).alias("requests"), F.sum(F.when(now, 0).otherwise(F.col("requests"))).alias("before"))
        .where("requests is not null")
        .select(
            "site_id", "minute", "request_src", "z", "requests",
            (100.0 * F.col("requests") / F.col("request_count")).alias("share_pct"),
            (F.col("before") / (F.col("n") - 1)).alias("usual"),
        )
    )


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(prepare_session(spark), data_dir, "requests")


def server_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, every outage with its length, failed requests and affected clients."""
    return outages(_requests(spark, data_dir))


def client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and client, every visit with its volume, errors, entry and exit page."""
    return visits(_requests(spark, data_dir))


def spike_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and spiking minute, the clients behind it, to tell attacks from crowds."""
    return clients_of_spikes(_requests(spark, data_dir))
