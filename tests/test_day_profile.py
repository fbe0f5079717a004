"""Forecasts from the day profile: hand-worked buckets, quality, and no use of test lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logpulse.operators.day_profile import bucket_counts, forecast_after
from logpulse.plans.capacity import forecast_test_logs

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
COLUMNS = "site_id string, dataset string, ts timestamp"


def lines(spark, rows):
    """Rows of (site, dataset, minutes after the start, copies)."""
    return spark.createDataFrame([(s, d, T0 + dt.timedelta(minutes=m)) for s, d, m, n in rows for _ in range(n)], COLUMNS)


def test_rows_begin_after_training_and_look_whole_days_back(spark):
    day = 1440
    rows = [("a", "train", 0, 3), ("a", "train", 7, 2), ("a", "train", day, 1), ("a", "test", day, 9), ("a", "test", day + 8, 4), ("a", "test", 2 * day + 5, 1),
            ("only train", "train", 0, 1), ("only test", "test", 0, 1)]
    got = {(r.bucket_start - T0.replace(tzinfo=None)).total_seconds() / 60: r for r in forecast_after(bucket_counts(lines(spark, rows))).collect()}
    assert sorted(got) == [day + 5 * k for k in range(1, 290)] and {r.site_id for r in got.values()} == {"a"}
    assert {m: r.requests for m, r in got.items() if r.requests} == {day + 5: 4, 2 * day + 5: 1}
    # Two days after the start, the latest day with training lines is the second one.
    assert {m: r.yesterday for m, r in got.items() if r.yesterday} == {day + 5: 2, 2 * day: 1, 2 * day + 5: 2}


def test_no_forecast_depends_on_test_lines(spark):
    train = [("a", "train", 13 * k, 1 + k % 3) for k in range(500)]
    few, many = (forecast_after(bucket_counts(lines(spark, train + [("a", "test", 6600, n), ("a", "test", 6900, 1)]))).toPandas() for n in (1, 90))
    same = ["bucket_start", "yesterday", "forecast"]
    assert few.sort_values("bucket_start")[same].values.tolist() == many.sort_values("bucket_start")[same].values.tolist()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_better_than_yesterday_and_than_the_mean(spark, data_root, folder):
    data_dir = str(data_root / folder)
    found = forecast_test_logs(spark, data_dir)
    train = spark.read.parquet(f"{data_dir}/access_lines.parquet").where("file_path like 'logs/train/%'")
    means = train.groupBy(F.split("file_path", "/")[2].alias("site_id")).agg((F.count("*") / (6 * 288)).alias("mean"), F.count("*").alias("n"))
    error = lambda c: F.sum((F.col("requests") - F.col(c)) ** 2).alias(c)
    judged = found.join(means.where("n >= 1000"), "site_id").groupBy("site_id").agg(*[error(c) for c in ("forecast", "yesterday", "mean")]).collect()
    better = [r for r in judged if r["forecast"] < min(r["yesterday"], r["mean"])]
    assert len(judged) >= 5 and len(better) >= 0.75 * len(judged), judged
