"""Audience, endpoints and shared requests on hand-worked rows made up for the tests."""

import datetime as dt

from logpulse.plans import audience as A

COLUMNS = (
    "request_id long, batch_id long, site_id string, ts timestamp, timestamp string, request_src string, method string, "
    "dest_path string, http_type string, status int, bytes long"
)


def requests(spark, rows):
    """Rows of (id, site, day of March or None, host, path, status)."""
    at = lambda day: None if day is None else dt.datetime(2024, 3, day, 23, 30, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, 1, site, at(day), "t", host, "GET", path, "HTTP/1.1", status, 10) for i, site, day, host, path, status in rows], COLUMNS)


def test_clients_count_once_a_day_and_stay_reached_for_a_week(spark):
    rows = [(1, "a", 1, "x", "/", 200), (2, "a", 1, "x", "/", 200), (3, "a", 8, "x", "/", 200), (4, "a", 3, "y", "/", 200), (5, "a", None, "z", "/", 200),
            (6, "a", 4, None, "/", 200), (7, "b", 1, "x", "/", 200)]
    sites = spark.createDataFrame([("a", 3600)], "site_id string, utc_offset_s int")  # an hour east, so a day later
    got = {(r.site_id, r.local_date.day): (r.clients, r.new_clients, r.reached) for r in A.audience(requests(spark, rows), sites).collect()}
    assert got == {
        ("a", 2): (1, 1, 1), ("a", 3): (0, 0, 1), ("a", 4): (1, 1, 2), **{("a", d): (0, 0, 2) for d in (5, 6, 7, 8)}, ("a", 9): (1, 0, 2), ("b", 1): (1, 1, 1),
    }


def test_ids_and_queries_make_no_endpoints(spark):
    paths = ["/api/v2/orders/52?expand=lines", "/api/v3/orders/7", "/api//x/", "", "/?a=1?b", "/é/Up"]
    rows = [(k, "a", None, None if k else "h", p, 404 if k == 1 else 200) for k, p in enumerate(paths)]
    got = {r.endpoint: (r.requests, r.paths, r.clients, r.errors, r.error_pct) for r in A.endpoints(requests(spark, rows)).collect()}
    one = (1, 1, 0, 0, 0.0)
    assert got == {"/api/*/orders/*": (2, 2, 1, 1, 50.0), "/api//x/": one, "": one, "/": one, "/é/Up": one}


def test_pseudonyms_depend_on_host_and_secret_alone(spark):
    rows = [(1, "a", 1, "10.0.0.1", "/p?token=1", 200), (1, "a", 1, "10.0.0.1", "/p?token=1", 200), (2, "b", 2, "10.0.0.1", "/q", 200), (3, "a", 1, "10.0.0.2", "", 200),
            (4, "a", None, None, "/", 500)]
    table = requests(spark, rows).repartition(3)
    shared = A.shareable(table, "made-up secret")
    assert "made-up" not in shared._jdf.queryExecution().toString()
    first, again, other = ({r.request_id: r for r in A.shareable(table, s).collect()} for s in ("made-up secret", "made-up secret", "another"))
    assert first == again and len(first) == 4 and first[1].dest_path == "/p"
    assert first[1].client == first[2].client != first[3].client and first[4].client is None
    assert not {r.client for r in first.values()} & {r.client for r in other.values()} - {None}
