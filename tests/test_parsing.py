"""The log parser on lines whose fields are worked out by hand, and its outputs on the test tables."""

from datetime import datetime

import pytest

from logpulse.operators import timeseries
from logpulse.sources import log_files

# Line, then method, path, protocol, status and bytes; None where the grammar rejects the line.
CASES = [
    ('10.0.0.1 - - [04/Mar/2024:10:00:00 +0100] "GET /a?b=1 HTTP/1.1" 200 512', ("GET", "/a?b=1", "HTTP/1.1", 200, 512)),
    ('h - - [04/Mar/2024:10:00:00 +0100] "post /form" 302 -', ("POST", "/form", "", 302, 0)),
    ('h - - [04/Mar/2024:10:00:00 +0100] "???" 400 +17 "ref" "agent"', ("", "", "", 400, 17)),
    ('h - - [04/Mar/2024:10:00:00 +0100] "" 408 1.5', ("", "", "", 408, 0)),
    ('h - - [04/Mar/2024:10:00:00 +0100] "GET /say "hi" HTTP/1.0" 200 n/a', ("GET", "/say", "", 200, 0)),
    (' h - - [04/Mar/2024:10:00:00 +0100] "GET / HTTP/1.1" 200 1', None),
    ('h - bob [04/Mar/2024:10:00:00 +0100] "GET / HTTP/1.1" 200 1', None),
    ('h - - [04/Mar/2024:10:00:00 +0100] "GET / HTTP/1.1" OK 1', None),
    ('h - - [04/Mar/2024:10:00:00 +0100] "GET /\n HTTP/1.1" 200 1', None),
    ("", None),
]
TIMES = [
    ("04/Mar/2024:10:00:00 +0100", datetime(2024, 3, 4, 9), 3600),
    ("4/mar/2024:23:30:00 -04:00", datetime(2024, 3, 5, 3, 30), -14400),
    ("30/Feb/2024:10:00:00 +0000", None, None),
    ("yesterday", None, None),
]


def test_dense_range_spans_decades(spark):
    bounds = spark.createDataFrame([("a", 0, 1_710_000_000)], "k string, lo long, hi long")
    dense = timeseries.dense_range(bounds, ["k"], "lo", "hi", 3600, "t")
    assert dense.count() == 475_001


def test_csv_keeps_spaces_control_characters_and_breaks(spark, tmp_path):
    rows = [(" h ", " 04/Mar ", "GET", "/a\x01", "", 200, 1), (None, "t", "", '/q"x", y', "HTTP/1.1", None, 2), ("", "a\nb", "GET", "/\t", " ", 1, 3)]
    table = spark.createDataFrame(rows, log_files.schemas.REQUEST)
    log_files.write_requests_csv(table.select(*log_files.schemas.REQUEST_COLUMNS), str(tmp_path / "csv"))
    back = log_files.read_requests_csv(spark, str(tmp_path / "csv")).collect()
    assert sorted(map(tuple, back), key=lambda r: r[-1]) == sorted(map(tuple, table.collect()), key=lambda r: r[-1])
