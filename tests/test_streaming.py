"""Streaming jobs against brute-force batch answers on small built streams.

The request rows are made up for the test: a few sites, upload batches with
late rows, untimed rows and exact repeats.
"""

import datetime as dt
import itertools
import os
import random
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logpulse import schemas
from logpulse.operators import forecast as FC
from logpulse.operators import traffic as TR
from logpulse.operators.timeseries import fill_gaps
from logpulse.functions import timecols as T
from logpulse.streaming import ingest, live, sources
from logpulse.streaming.clean_load import CleanLoad
from logpulse.streaming.epochs import EpochTables
from logpulse.streaming.monitor import RequestMonitor, site_minutes
from logpulse.streaming.watermark import Latest, advance

T0 = dt.datetime(2024, 3, 4, 0, 0, 0)


def made_up_requests(n_batches=18, seed=7):
    rnd = random.Random(seed)
    rows, rid = [], 0
    for b in range(1, n_batches + 1):
        for _ in range(rnd.randint(0, 12)):
            rid += 1
            site = rnd.choice(["hot", "hot", "hot", "a", "b"])
            base = T0 + dt.timedelta(minutes=5 * b, seconds=rnd.randint(0, 299))
            ts = base - dt.timedelta(minutes=rnd.choice([0, 0, 0, 0, 12, 25])) if rnd.random() < 0.9 else None
            status = rnd.choice([200, 200, 304, 404, 500, 42, None])
            row = (rid, b, site, f"h{rnd.randint(1, 9)}", "t", ts, -14400 if ts else None, "GET", "/p", "HTTP/1.0", status, rnd.randint(-5, 5000))
            rows.append(row)
            if rnd.random() < 0.05:
                rows.append(row)            # an exact repeat of the upload
    return rows


def land(spark, rows, folder: Path, per_file_batches=1):
    df = spark.createDataFrame(rows, schemas.COLLECTED_REQUEST)
    folder.mkdir(parents=True, exist_ok=True)
    batches = sorted({r[1] for r in rows})
    files = []
    for i in range(0, len(batches), per_file_batches):
        part = batches[i:i + per_file_batches]
        out = folder / f"_tmp{i}"
        df.where(F.col("batch_id").isin(part)).coalesce(1).write.parquet(str(out))
        f = next(out.glob("part-*.parquet"))
        target = folder / f"upload-{i:05d}.parquet"
        os.link(f, target)
        os.utime(target, (1_600_000_000 + i, 1_600_000_000 + i))
        files.append(target)
    return files


def brute_force(rows, delay=dt.timedelta(minutes=10)):
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r[1], []).append(r)
    seen_max, audit, kept = None, {}, []
    for b in sorted(by_batch):
        wm = seen_max - delay if seen_max else None
        late = [r for r in by_batch[b] if r[5] and wm and r[5] < wm]
        audit[b] = (len(by_batch[b]), sum(1 for r in by_batch[b] if r[5] is None), len(late))
        kept += [r for r in by_batch[b] if r[5] and not (wm and r[5] < wm)]
        ts = [r[5] for r in by_batch[b] if r[5]]
        if ts:
            seen_max = max([seen_max] + ts) if seen_max else max(ts)
    return audit, kept


@pytest.fixture(scope="module")
def rows():
    return made_up_requests()


def run_monitor(spark, rows, tmp: Path, per_trigger, restart_at=None, **kw):
    inbox = tmp / "inbox"
    files = land(spark, rows, tmp / "staged")
    inbox.mkdir()
    sites = spark.createDataFrame([("hot", None), ("a", T0), ("b", None)], "site_id string, last_scale_at timestamp")
    mon = RequestMonitor(spark, str(tmp / "out"), sites=sites, **kw)
    stream = sources.request_stream(spark, str(inbox), per_trigger)
    stops = [restart_at, len(files)] if restart_at else [len(files)]
    for upto in stops:
        for f in files[:upto]:
            if not (inbox / f.name).exists():
                os.link(f, inbox / f.name)
        mon.start(stream, str(tmp / "ckpt")).awaitTermination()
    mon.flush()
    return mon


def test_audit_and_traffic_match_brute_force(spark, rows, tmp_path):
    audit, kept = brute_force(rows)
    mon = run_monitor(spark, rows, tmp_path, per_trigger=3, restart_at=10)
    got = {r["batch_id"]: (r["rows"], r["untimed"], r["late"]) for r in mon.audit().collect()}
    assert got == audit
    want = pd.DataFrame(kept).groupby([2, pd.Series([r[5].replace(second=0) for r in kept])]).size().to_dict()
    traffic = {(r["site_id"], r["minute"]): r["requests"] for r in mon.traffic().collect()}
    assert traffic == want


def test_trigger_size_does_not_change_results(spark, rows, tmp_path):
    a = run_monitor(spark, rows, tmp_path / "one", per_trigger=1, alerts=True, scaling=True)
    b = run_monitor(spark, rows, tmp_path / "many", per_trigger=7, restart_at=9, alerts=True, scaling=True)
    for name in ("audit", "traffic", "alerts", "recommendations"):
        x = sorted(map(tuple, getattr(a, name)().collect()), key=str)
        y = sorted(map(tuple, getattr(b, name)().collect()), key=str)
        assert x == y, name


def test_stream_scaling_equals_batch_on_kept_rows(spark, rows, tmp_path):
    _, kept = brute_force(rows)
    mon = run_monitor(spark, rows, tmp_path, per_trigger=4, restart_at=7, alerts=False, scaling=True)
    kept_df = spark.createDataFrame(kept, schemas.COLLECTED_REQUEST)
    sparse = kept_df.groupBy("site_id", T.minute_of("ts").alias("minute")).agg(F.count(F.lit(1)).alias("request_count"))
    dense = fill_gaps(sparse, ["site_id"], "minute", 60, ["request_count"], position="pos")
    sites = spark.createDataFrame([("hot", None), ("a", T0), ("b", None)], "site_id string, last_scale_at timestamp")
    batch = FC.rolling_recommendations(dense, ["site_id"], time_col="minute", last_scale=sites)
    cols = ["site_id", "minute", "request_count", "action", "reason", "suggested_instances", "predicted_load_avg", "is_anomaly"]
    x = sorted(map(tuple, mon.recommendations().select(*cols).collect()), key=str)
    y = sorted(map(tuple, batch.select(*cols).collect()), key=str)
    assert x == y


def test_live_views_equal_batch(spark, rows, tmp_path):
    inbox = tmp_path / "inbox"
    files = land(spark, rows, tmp_path / "staged")
    inbox.mkdir()
    stream = sources.request_stream(spark, str(inbox), 5)
    for name, build in (("m", live.current_metrics_updates), ("t", live.log_tail_updates)):
        for upto in (9, len(files)):
            for f in files[:upto]:
                if not (inbox / f.name).exists():
                    os.link(f, inbox / f.name)
            live.run_to_sink(build(stream, salt_buckets=3), str(tmp_path / name), str(tmp_path / f"ck{name}")).awaitTermination()
    batch_df = spark.createDataFrame(rows, schemas.COLLECTED_REQUEST)
    got = sorted(map(tuple, live.merge_current_metrics(spark.read.parquet(str(tmp_path / "m"))).collect()), key=str)
    want = sorted(map(tuple, TR.current_metrics(batch_df).collect()), key=str)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert [round(v, 9) if isinstance(v, float) else v for v in g] == [round(v, 9) if isinstance(v, float) else v for v in w]
    tail = live.merge_log_tail(spark.read.parquet(str(tmp_path / "t")))
    w = TR.log_tail(batch_df)
    assert sorted(map(tuple, tail.collect())) == sorted(map(tuple, w.collect()))


def test_load_totals_cover_every_batch_of_all_runs(spark, rows, tmp_path):
    files = land(spark, rows, tmp_path / "staged")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    load = ingest.RequestLoad(spark, str(tmp_path / "out"))
    for some in (files[:7], files[7:]):
        for f in some:
            os.link(f, inbox / f.name)
        load.start(sources.request_stream(spark, str(inbox), 2), str(tmp_path / "ckpt")).awaitTermination()
    ledger = sorted(load.progress().collect(), key=lambda r: r.batch_id)
    assert len(ledger) == -(-7 // 2) + -(-(len(files) - 7) // 2)
    assert [r.rows_so_far for r in ledger] == list(itertools.accumulate(r.rows_in_batch for r in ledger))
    assert ledger[-1].rows_so_far == len(rows) == spark.read.parquet(str(tmp_path / "out" / "rows")).count()


def test_an_upload_cut_between_triggers_changes_nothing():
    whole = {1: 100, 2: 900_000_000, 3: None, 4: 950_000_000}
    marks, latest = advance(Latest(), whole.items(), 600)
    assert marks == {1: None, 2: 100 - 600_000_000, 3: 300_000_000, 4: 300_000_000}
    first, carried = advance(Latest(), [(1, 100), (2, 5)], 600)
    second, end = advance(carried, [(2, 900_000_000), (3, None)], 600)
    third, end = advance(end, [(3, None), (4, 950_000_000)], 600)
    assert first | second | third == marks and end == latest


def test_late_rows_are_restated_once(spark, rows, tmp_path):
    mon = run_monitor(spark, rows, tmp_path, per_trigger=4, restart_at=7, alerts=False)
    _, kept = brute_force(rows)
    minute = lambda r: (r[2], r[5].replace(second=0))
    live, full = Counter(map(minute, kept)), Counter(minute(r) for r in rows if r[5])
    complete = spark.createDataFrame(rows, schemas.COLLECTED_REQUEST)
    early = mon.restate(complete).collect()                    # open minutes are left to the stream
    late = mon.restate(complete, drained=True).collect()
    got = {(r["site_id"], r["minute"]): (r["live_requests"], r["requests"]) for r in early + late}
    assert early and got == {k: (live[k], n) for k, n in full.items() if n > live[k]}
    counts = ["site_id", "minute", "requests", "bytes", "client_4xx", "server_5xx"]
    want = sorted(map(tuple, site_minutes(complete.where("ts is not null")).select(*counts).collect()))
    assert sorted(map(tuple, mon.traffic().select(*counts).collect())) == want
    assert mon.restate(complete, drained=True).collect() == []  # a second correction changes nothing
    assert sorted(map(tuple, mon.traffic().select(*counts).collect())) == want


def test_a_micro_batch_reads_only_what_the_last_one_left(spark, rows, tmp_path, monkeypatch):
    read = []
    plain = EpochTables.read_epoch
    monkeypatch.setattr(EpochTables, "read_epoch", lambda self, name, schema, epoch: read.append((name, epoch)) or plain(self, name, schema, epoch))
    monkeypatch.setattr(EpochTables, "read", lambda *_, **__: pytest.fail("a micro-batch reads a whole table"))
    mon = RequestMonitor(spark, str(tmp_path), alerts=True)
    for epoch in range(6):
        mon.process(spark.createDataFrame([r for r in rows if r[1] == epoch + 1] or rows[:1], schemas.COLLECTED_REQUEST), epoch)
    assert sorted(read) == sorted((name, epoch - 1) for epoch in range(6) for name in ("open", "state"))


def test_each_request_is_loaded_once_whatever_happens(spark, tmp_path, monkeypatch):
    first = made_up_requests(12, seed=3)
    again = [(r[0], r[1] + 3, *r[2:]) for r in first[::5] if r[1] < 9]  # copies that come with a later upload
    rows = first + again
    frame = lambda some: spark.createDataFrame(some, schemas.COLLECTED_REQUEST)
    load = CleanLoad(spark, str(tmp_path), ids_per_range=20)
    cuts = [(1, 2), (3, 3), (4, 8), (9, 15)]
    for epoch, (low, high) in enumerate(cuts):
        batch = frame([r for r in rows if low <= r[1] <= high])
        if epoch == 2:  # the first attempt dies after the table is written, the second after the ledger
            for lost in ("ledger", "runs"):
                write = EpochTables.write
                with monkeypatch.context() as m:
                    m.setattr(EpochTables, "write", lambda s, df, name, e: write(s, df, name, e) if name != lost else 1 / 0)
                    with pytest.raises(ZeroDivisionError):
                        load.process(batch, epoch)
                assert load.requests().count() == len({r[0] for r in rows if r[1] <= 3})
            load = CleanLoad(spark, str(tmp_path), ids_per_range=20)
        load.process(batch, epoch)
    stored = [tuple(r) for r in load.requests().select(*schemas.COLLECTED_REQUEST.fieldNames()).collect()]
    assert sorted(stored, key=str) == sorted({r[0]: r for r in reversed(sorted(rows, key=lambda r: r[1]))}.values(), key=str)
    ledger = {r["batch_id"]: tuple(r)[1:] for r in load.ledger().collect()}
    so_far = 0
    for b in sorted({r[1] for r in rows}):
        n, new = sum(r[1] == b for r in rows), sum(r[1] == b for r in stored)
        so_far += n
        assert ledger.pop(b) == (n, new, n - new, so_far)
    assert not ledger and load.speed().first()["rows"] == len(rows)
