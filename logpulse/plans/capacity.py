"""Capacity jobs: dense metric series, forecasts, spikes and scaling recommendations.

Sources: ``metric_points`` (agent reports per series and minute),
``metric_docs`` (posted history documents), ``requests`` + ``sites`` and raw
``access_lines`` for the end-to-end variants.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from logpulse import config as C
from logpulse.functions import timecols as T
from logpulse.operators import accuracy, day_profile
from logpulse.operators import buckets as B
from logpulse.operators import forecast as FC
from logpulse.operators import parse as P
from logpulse.operators import scaling as pol
from logpulse.operators.cooldown import with_last_scale_out
from logpulse.operators.timeseries import dense_metric_series, fill_gaps, latest_metric_points
from logpulse.session import checkpoint_root, prepare_session, scratch_path, spread_by
from logpulse.sources import log_files, metric_docs
from logpulse.sources.tables import load_table


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return load_table(spark, data_dir, "metric_points")


def _dense(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return dense_metric_series(_points(spark, data_dir), **kw)


# ------------------------------------------------------------------ dense series


def fill_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reported series made dense per minute; missing minutes 0 and flagged."""
    return _dense(spark, data_dir, filled_flag="filled").select("series_id", "ts", "request_count", "bytes", "filled")


def trailing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every minute of every series, the last 60 counts ending there (oldest first)."""
    d = _dense(spark, data_dir)
    w = Window.partitionBy("series_id").orderBy("ts").rowsBetween(-(C.HISTORY_LENGTH - 1), 0)
    h = d.withColumn("history", F.collect_list("request_count").over(w))
    return h.select("series_id", "ts", F.size("history").cast("int").alias("n"), "history")


def spike_scores(series: DataFrame, keys=("series_id",), order="ts", value="request_count", length=C.HISTORY_LENGTH) -> DataFrame:
    """Add ``n``, ``z`` and ``is_anomaly``: the newest count against its trailing window."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(length - 1), 0)
    sd = F.stddev_samp(value).over(w)
    z = F.when(sd > 0, (F.col(value) - F.avg(value).over(w)) / sd)
    return series.withColumn("n", F.count(F.lit(1)).over(w).cast("int")).withColumn("z", z).withColumn(
        "is_anomaly", F.coalesce(F.col("z") > C.SPIKE_Z, F.lit(False))
    )


def detect_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and minute, the z-score of the newest count in its trailing hour; flagged above 3."""
    return spike_scores(_dense(spark, data_dir)).select("series_id", "ts", "n", "z", "is_anomaly")


# ------------------------------------------------------------------ snapshot forecasts


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.series_forecasts(_dense(spark, data_dir), ["series_id"], "ts", "request_count")


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the five-minute-ahead forecast fitted on its whole dense history."""
    s = _snapshots(spark, data_dir)
    return s.select("series_id", F.posexplode("forecast").alias("_i", "forecast")).select(
        "series_id", (F.col("_i") + 1).cast("int").alias("step"), "forecast"
    )


def predicted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the mean of its forecast, 0 without one."""
    s = _snapshots(spark, data_dir)
    return s.select("series_id", F.coalesce(F.try_divide(F.aggregate("forecast", F.lit(0.0), lambda a, x: a + x), F.size("forecast")), F.lit(0.0)).alias("load"))


def required_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, instances for the predicted load at 1,000 requests per minute each."""
    return _snapshots(spark, data_dir).select("series_id", "load", "instances")


def hourly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the hourly cost of the suggested instances."""
    s = _snapshots(spark, data_dir)
    return s.select("series_id", "instances", (F.col("instances") * C.COST_PER_INSTANCE_HOUR).alias("estimated_hourly_cost"))


def recommend_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, one recommendation from its whole history."""
    s = _snapshots(spark, data_dir)
    schema = StructType(
        [
            StructField("series_id", StringType()),
            StructField("action", StringType()),
            StructField("reason", StringType()),
            StructField("suggested_instances", LongType()),
            StructField("predicted_load_avg", DoubleType()),
            StructField("is_anomaly", BooleanType()),
            StructField("estimated_hourly_cost", DoubleType()),
        ]
    )

    def decide(batches):
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                z = None if r.z is None or pd.isna(r.z) else float(r.z)
                act, why = pol.decide(z, float("inf"), float(r.load), int(r.instances))
                rows.append((r.series_id, act, why, int(r.instances), float(r.load), bool(r.is_anomaly), pol.hourly_cost(int(r.instances))))
            yield pd.DataFrame(rows, columns=schema.fieldNames())

    return s.select("series_id", "z", "load", "instances", "is_anomaly").mapInPandas(decide, schema)


# ------------------------------------------------------------------ rolling recommendations


def _numbered_minutes(points: DataFrame) -> DataFrame:
    """The dense series with each minute's place ``pos`` in it, from 1."""
    latest = latest_metric_points(points).withColumn("ts", T.minute_of("ts"))
    return fill_gaps(latest, ["series_id"], "ts", 60, ["request_count", "bytes"], position="pos")


def timeline(points: DataFrame) -> DataFrame:
    """Per series and minute of the dense series: the recommendation from the trailing hour."""
    return FC.rolling_recommendations(_numbered_minutes(points), ["series_id"], time_col="ts", pos_col="pos", value="request_count")


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and step ahead, the errors of the rolling forecasts and of two naive ones."""
    return accuracy.forecast_accuracy(_numbered_minutes(_points(spark, data_dir)))


def scaling_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every minute of every series, the recommendation with a 5-minute cooldown."""
    t = timeline(_points(spark, data_dir))
    return t.select("series_id", "ts", "action", "reason", "suggested_instances", "predicted_load_avg", "is_anomaly", "estimated_hourly_cost")


def scale_out_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted scale-out per series with its load, instances and the gap since the previous one."""
    t = timeline(_points(spark, data_dir)).where(F.col("action") == "SCALE_OUT")
    w = Window.partitionBy("series_id").orderBy("ts")
    gap = (T.epoch_s("ts") - T.epoch_s(F.lag("ts").over(w))) / 60.0
    return t.select("series_id", "ts", "predicted_load_avg", "suggested_instances", gap.alias("gap_min"))


def daily_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and UTC day: billed cost of the per-minute suggestions and minutes per action."""
    t = timeline(_points(spark, data_dir))
    a = F.col("action")
    return t.groupBy("series_id", T.utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.sum(F.col("estimated_hourly_cost") / 60.0).alias("cost"),
        F.max("suggested_instances").alias("max_instances"),
        F.count_if(a == "SCALE_OUT").alias("scale_out"),
        F.count_if(a == "COOLDOWN").alias("cooldown"),
        F.count_if(a == "WARNING").alias("warning"),
        F.count_if(a == "MAINTAIN").alias("maintain"),
    )


def capacity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and UTC hour: peak and mean fleet size summed over the site's series each minute."""
    t = timeline(_points(spark, data_dir)).withColumn("site_id", F.split("series_id", "/").getItem(0))
    per_min = t.groupBy("site_id", "ts").agg(F.sum("suggested_instances").alias("fleet"))
    fleet = per_min.groupBy("site_id", T.bucket_start("ts", 3600).alias("hour_start")).agg(
        F.max("fleet").alias("peak_fleet"), F.avg("fleet").alias("mean_fleet")
    )
    series = t.groupBy("site_id", T.bucket_start("ts", 3600).alias("hour_start")).agg(
        F.count_distinct("series_id").alias("series")
    )
    return fleet.join(series, ["site_id", "hour_start"])


def backtest(recommended: DataFrame) -> DataFrame:
    """Per site, how each minute's suggested instances would have served the next minute's load.

    ``recommended`` has ``series_id`` (``<site>/...``), ``ts``, ``request_count``
    and ``suggested_instances`` for every minute of each series.
    """
    serving = F.lag("suggested_instances").over(Window.partitionBy("series_id").orderBy("ts"))
    judged = recommended.withColumn("site_id", F.split("series_id", "/").getItem(0)).withColumn("serving", serving).where("serving is not null")
    minutes = judged.groupBy("site_id", "ts").agg(F.sum("serving").alias("fleet"), F.sum("request_count").alias("load"))
    needed = F.greatest(F.lit(0), F.ceil(F.col("load") / C.CAPACITY_PER_INSTANCE)).cast("long")
    served = (C.CAPACITY_PER_INSTANCE * F.col("fleet")).cast("long")
    return minutes.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.count_if(needed > F.col("fleet")).alias("under_minutes"),
        F.sum(F.greatest(F.lit(0), F.col("load") - served)).alias("unserved_requests"),
        F.sum("fleet").alias("instance_minutes"),
        F.sum(F.greatest(F.lit(0), F.col("fleet") - needed)).alias("idle_instance_minutes"),
        (F.sum("fleet") * C.COST_PER_INSTANCE_HOUR / 60).alias("cost"),
    )


def scaling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, under-served minutes, idle instances and cost had the recommendations been followed."""
    return backtest(timeline(_points(spark, data_dir)))


def _site_minutes(requests: DataFrame) -> DataFrame:
    sparse = (
        requests.where(F.col("ts").isNotNull())
        .groupBy("site_id", T.minute_of("ts").alias("minute"))
        .agg(F.count(F.lit(1)).alias("request_count"))
    )
    return fill_gaps(sparse, ["site_id"], "minute", 60, ["request_count"], position="pos")


def scaling_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and minute of traffic: the action, starting from each site's last known scale-out."""
    prepare_session(spark)
    req = load_table(spark, data_dir, "requests")
    sites = load_table(spark, data_dir, "sites").select("site_id", "last_scale_at")
    rec = FC.rolling_recommendations(_site_minutes(req), ["site_id"], time_col="minute", pos_col="pos", last_scale=sites)
    return rec.select("site_id", "minute", "action", "elapsed_min")


def recommend_from_lines(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Raw lines -> parsed requests -> per site and minute counts -> recommendations.

    With ``out_dir`` the rejected lines, the per-minute rollup and the
    recommendations are written there (Parquet), and the returned DataFrame
    reads the written recommendations, so later actions do not recompute the
    chain.
    """
    lines = P.with_path_parts(lines)
    parsed = P.parse_access_log(lines.drop("dataset"), with_time=True)
    spark = lines.sparkSession
    rollup = _site_minutes(parsed)
    if out_dir:
        P.rejected_lines(lines).write.mode("errorifexists").parquet(f"{out_dir}/rejected")
        rollup.write.mode("errorifexists").parquet(f"{out_dir}/minute_rollup")
        rollup = spark.read.parquet(f"{out_dir}/minute_rollup")
    rec = FC.rolling_recommendations(rollup, ["site_id"], time_col="minute", pos_col="pos")
    rec = rec.select("site_id", "minute", "request_count", "action", "reason", "suggested_instances", "predicted_load_avg", "is_anomaly", "estimated_hourly_cost")
    if out_dir:
        rec.write.mode("errorifexists").parquet(f"{out_dir}/recommendations")
        rec = spark.read.parquet(f"{out_dir}/recommendations")
    return rec


def scaling_from_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end from raw log lines to per-site, per-minute recommendations with cooldown."""
    prepare_session(spark)
    lines = log_files.lines_from_table(load_table(spark, data_dir, "access_lines"))
    return recommend_from_lines(lines, scratch_path(spark, "scaling-from-logs"))


# ------------------------------------------------------------------ posted documents


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return metric_docs.decode_metric_docs(load_table(spark, data_dir, "metric_docs"))


def read_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per point of every valid posted document; rejected ones are quarantined and counted."""
    decoded = _decoded(spark, data_dir)
    metric_docs.quarantine(decoded, scratch_path(spark, "rejected-documents"))
    return metric_docs.metric_history_points(decoded)


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected document with the reason and its bad points, for the caller to mend and resend."""
    return metric_docs.rejected(_decoded(spark, data_dir))


def _doc_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = _decoded(spark, data_dir)
    metric_docs.quarantine(decoded, scratch_path(spark, "rejected-documents"))
    return FC.history_forecasts(metric_docs.history_counts(decoded).select("doc_id", "series_id", "sent_at", "history"))


def forecast_api_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-step forecast of every valid posted document."""
    return _doc_forecasts(spark, data_dir).select("doc_id", "series_id", "forecast")


def forecast_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which forecast rule applies to each valid posted document."""
    return _doc_forecasts(spark, data_dir).select("doc_id", "n", "kind", "history_mean")


def scaling_api_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One recommendation per valid document, cooldown carried across each caller's calls."""
    f = _doc_forecasts(spark, data_dir).select("doc_id", "series_id", "sent_at", "z", "load", "instances")
    checkpoint_root(spark)
    f = with_last_scale_out(f.checkpoint(), ["series_id"], "sent_at")  # fitted once, read twice
    schema = StructType(
        [
            StructField("doc_id", LongType()),
            StructField("series_id", StringType()),
            StructField("action", StringType()),
            StructField("reason", StringType()),
            StructField("suggested_instances", LongType()),
            StructField("predicted_load_avg", DoubleType()),
            StructField("is_anomaly", BooleanType()),
            StructField("estimated_hourly_cost", DoubleType()),
        ]
    )

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["sent_at", "doc_id"]).reset_index(drop=True)
        t = FC._epoch_seconds(pdf["sent_at"])
        zs = pdf["z"].to_numpy(dtype=np.float64)
        last = pdf["last_scale_s"].iloc[0]
        acts, why, _, _ = pol.fold_policy(t, zs, pdf["load"], pdf["instances"], None if np.isnan(last) else last)
        return pd.DataFrame(
            {
                "doc_id": pdf["doc_id"].astype("int64"),
                "series_id": pdf["series_id"],
                "action": acts,
                "reason": why,
                "suggested_instances": pdf["instances"].astype("int64"),
                "predicted_load_avg": pdf["load"].astype("float64"),
                "is_anomaly": [pol.is_spike(None if np.isnan(z) else z) for z in zs],
                "estimated_hourly_cost": [pol.hourly_cost(int(i)) for i in pdf["instances"]],
            }
        )

    return spread_by(f, ["series_id", "stretch"]).groupBy("series_id", "stretch").applyInPandas(fold, schema)


def forecast_test_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and five minutes after the training logs: forecast, test lines, and the day before."""
    prepare_session(spark)
    lines = P.with_path_parts(log_files.lines_from_table(load_table(spark, data_dir, "access_lines")))
    timed = P.parse_access_log(lines, with_time=True).where("ts is not null")
    # One small row per site and five minutes, stored so that the text is parsed once.
    path = scratch_path(spark, "bucket-counts")
    day_profile.bucket_counts(timed).write.parquet(path)
    return day_profile.forecast_after(spark.read.parquet(path))
