"""Rejected history documents and the scaling backtest on hand-worked rows made up for the tests."""

import datetime as dt
import hashlib

from logpulse.plans.capacity import backtest

POINT = '{"timestamp": "t", "request_count": 1, "bytes": "2"}'


def test_instances_serve_the_minute_after_their_recommendation(spark):
    at = lambda minute: dt.datetime(2024, 3, 4, 0, minute)
    rows = [("a/1", at(0), 9000, 1), ("a/1", at(1), 2500, 3), ("a/1", at(2), 100, 1), ("a/2", at(1), 50, 2), ("a/2", at(2), 0, 1), ("b/1", at(0), 5, 1)]
    result = backtest(spark.createDataFrame(rows, "series_id string, ts timestamp, request_count long, suggested_instances long")).collect()
    # Minute 1: one instance for 2,500 requests. Minute 2: five instances for 100.
    assert [tuple(r)[:6] for r in result] == [("a", 2, 1, 1500, 6, 4)]
    assert abs(result[0].cost - 6 * 0.05 / 60) < 1e-12
