"""The page cache against a plain simulation, request by request, of rows made up for the test."""

import datetime as dt
import random
from collections import Counter

import pytest

from logpulse.operators.page_cache import savings

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
COLUMNS = "request_id long, batch_id long, site_id string, ts timestamp, method string, dest_path string, status int, bytes long"


def simulated(rows):
    stored, total, hits, saved = {}, Counter(), Counter(), Counter()
    before, after = Counter(), Counter()
    for _, _, site, ts, method, path, status, size in sorted({r for r in rows if r[3]}, key=lambda r: (r[3], r[1], r[0])):
        minute = site, ts.replace(second=0)
        total[site] += 1
        before[minute] += 1
        if method == "GET" and status == 200 and path:
            if (site, path) in stored and (ts - stored[site, path]).total_seconds() < 300:
                hits[site] += 1
                saved[site] += size
                continue
            stored[site, path] = ts
        after[minute] += 1
    peak = lambda counts, site: max((n for (s, _), n in counts.items() if s == site), default=0)
    return {s: (n, hits[s], 100 * hits[s] / n, saved[s], peak(before, s), peak(after, s)) for s, n in total.items()}


@pytest.mark.parametrize("stretch_s", [600, 1800, 86_400])
def test_savings_equal_a_plain_simulation(spark, stretch_s):
    rng = random.Random(stretch_s)
    rows = []
    for path, n, pause in (("/", 600, 20), ("/a", 200, 100), ("/b?x=1", 60, 300), ("", 50, 60), ("/once", 1, 1)):
        second = 0
        for _ in range(n):
            second += rng.choice([0, 1, pause, 2 * pause])
            ts = T0 + dt.timedelta(seconds=second)
            rows.append((len(rows), rng.randrange(3), rng.choice("aab"), ts, rng.choice(["GET"] * 9 + ["POST"]), path, rng.choice([200] * 9 + [None, 404]), rng.randrange(-5, 100)))
    rows += [(len(rows), 1, "a", None, "GET", "/", 200, 7), *rows[::10]]  # one without a time, and uploads repeated
    got = {r.site_id: tuple(r)[1:] for r in savings(spark.createDataFrame(rows, COLUMNS), stretch_s=stretch_s).collect()}
    assert got == {s: pytest.approx(v) for s, v in simulated(rows).items()}


def test_no_requests_save_nothing(spark):
    assert savings(spark.createDataFrame([], COLUMNS)).count() == 0
