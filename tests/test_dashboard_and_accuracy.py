"""Current numbers of incomplete tables, arrival order, and the forecasts' errors, on hand-worked rows."""

import datetime as dt

import numpy as np
import pytest

from logpulse import schemas
from logpulse.operators import holt
from logpulse.operators import traffic as TR
from logpulse.operators.accuracy import forecast_accuracy, judged_steps

T0 = dt.datetime(2024, 3, 4, 12, 0, 0)


def request(request_id, batch_id, second, status=200, size=60, site="a"):
    ts = None if second is None else T0 + dt.timedelta(seconds=second)
    return (request_id, batch_id, site, "h", "t", ts, 0 if ts else None, "GET", "/", "HTTP/1.0", status, size)


def table(spark, rows):
    return spark.createDataFrame(rows, schemas.COLLECTED_REQUEST)


def test_arrival_goes_by_upload_batch_before_record_id(spark):
    rows = [request(1, 1, 0), request(900, 1, 0), request(2, 2, 0), request(901, 2, 0), request(3, 3, 0)]  # two nodes, each with ids of its own
    last = {r["arrival_rank"]: r["request_id"] for r in TR.last_n_by_arrival(table(spark, rows), 4).collect()}
    assert last == {1: 3, 2: 901, 3: 2, 4: 900}
    assert [r["request_id"] for r in sorted(TR.log_tail(table(spark, rows), 2).collect(), key=lambda r: r["tail_rank"])] == [3, 901]


def test_numbers_of_tables_without_a_column(spark):
    rows = [request(i, 1, 0, 500, 6) for i in range(70)] + [request(100, 2, 61, 404, 30), request(101, 2, 1, 200, 90), request(102, 3, None, None, 600)]
    df = table(spark, rows)
    numbers = lambda *missing: tuple(TR.available_metrics(df.drop(*missing)).first())[1:]
    columns = ["timestamp", "request_src", "method", "dest_path", "status", "bytes"]
    assert numbers("ts", "timestamp", "utc_offset_s") == (60, 1.0, (600 + 90 + 30 + 57 * 6) / 60, 58, 100 * 58 / 60, columns[1:])
    assert numbers("bytes") == (2, 2 / 60, 0.0, 1, 50.0, columns[:5])
    assert numbers("status") == (2, 2 / 60, 2.0, 0, 0.0, columns[:4] + columns[5:])
    assert TR.log_table(df.drop("bytes", "ts")).columns == ["request_id", "request_src", "method", "dest_path", "status"]


def test_the_dashboard_reads_the_requests_once(spark, tmp_path):
    table(spark, [request(1, 1, 0)]).write.parquet(str(tmp_path / "r"))
    stored = spark.read.parquet(str(tmp_path / "r"))
    for view in (TR.current_metrics, TR.dashboard_snapshot):
        plan = view(stored)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1


def brute_force(counts, step):
    cases = []
    for t in range(9, len(counts) - step):
        history = np.array(counts[max(0, t - 59) : t + 1], float)
        cases.append((holt.forecast_one(history)[step - 1], counts[t], history.mean(), counts[t + step]))
    f, last, mean, came = np.array(cases).T
    return (len(cases), *(round(float(x), 6) for x in (abs(f - came).mean(), (f - came).mean(), abs(last - came).mean(), abs(mean - came).mean())))


@pytest.mark.parametrize("chunk_minutes", [70, 1440])
def test_errors_equal_judging_each_forecast(spark, chunk_minutes):
    rng = np.random.default_rng(4)
    long = [int(v) for v in 50 + 30 * np.sin(np.arange(230) / 20) + rng.integers(0, 9, 230)]
    rows = [(s, i + 1, v) for s, counts in (("long", long), ("short", long[:10]), ("least", long[:11])) for i, v in enumerate(counts)]
    out = forecast_accuracy(spark.createDataFrame(rows, "series_id string, pos long, request_count long"), chunk_minutes=chunk_minutes).collect()
    got = {(r["series_id"], r["step"]): tuple(r)[2:] for r in out}
    want = {("long", h): brute_force(long, h) for h in range(1, 6)} | {("least", 1): brute_force(long[:11], 1)}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row, abs=2e-6)


def test_no_forecast_sees_the_future():
    counts = np.arange(40.0) % 7
    changed = counts.copy()
    changed[30:] = 1000
    assert (holt.trailing_forecasts(counts)[9:30] == holt.trailing_forecasts(changed)[9:30]).all()
    assert (judged_steps(counts, 9, 25) == judged_steps(changed, 9, 25)).all()  # the last case is judged at minute 29
