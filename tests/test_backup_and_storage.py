import datetime as dt

from pyspark.sql import functions as F

from rackhouse.plans import backup, storage
from rackhouse.sources.storage import page_chain


def _rows(spark, data):
    return spark.createDataFrame(data, "report_id bigint, fleet string, queried_server string, attempt int, "
                                       "line_no int, Server string, Client string, Status string, "
                                       "`Start Time` string, `Bytes Protected` string, `Duration (s)` string")


def test_merge_retries_counts_each_report_once(spark):
    servers = spark.createDataFrame([("s1", "image"), ("s2", "image"), ("s3", "image")], "server string, fleet string")
    reports = spark.createDataFrame([(1, "image", "s1", 1, 200), (2, "image", "s1", 2, 200), (3, "image", "s2", 2, 200), (4, "image", "s3", 2, 500)],
                                    "report_id bigint, fleet string, server string, attempt int, status int")
    lines = spark.createDataFrame([
        (1, 0, "Server,Client"), (1, 1, "s1,c1"), (1, 2, "s1,c1"), (2, 0, "Server,Client"), (2, 1, "s1,c9"),
        (3, 0, "Client,Server"), (3, 1, "c2,s2"), (4, 0, "Server,Client"), (4, 1, "s3,c3")], "report_id bigint, line_no int, line string")
    merged = backup.merge_retries(servers, reports, lines)
    assert sorted((r.report_id, r.line_no, r.Client) for r in merged.collect()) == [(1, 1, "c1"), (1, 2, "c1"), (3, 1, "c2")]
    assert [(r.fleet, r.server) for r in backup.missing_servers(servers, reports, lines).collect()] == [("image", "s3")]
    assert backup.merge_retries(servers, reports.where("attempt = 1"), lines).count() == 2


def test_client_recovery_points(spark):
    def job(client, status, start, kind="Backup"):
        return client, status, start, kind

    rows = spark.createDataFrame([
        job("a", "Completed", "2026-11-29 02:00:00"), job("a", "Failed", "2026-11-29 02:00:00"), job("a", "Missed", "2026-11-29 03:00:00"),
        job("a", "Missed", "2026-11-29 03:00:00"), job("a", "Completed", "2026-11-29 20:00:00", "Restore"), job("a", "Failed", "2026-11-28 03:00:00"),
        job("b", "Failed", "2026-11-29 05:00:00"), job("b", None, "2026-11-29 06:00:00"), job("c", "Canceled", "2026-11-29 05:00:00"),
        job("d", "Completed", "soon"), job(None, "Completed", "2026-11-29 05:00:00")], "Client string, Status string, `Start Time` string, `Job Type` string")
    got = backup.client_recovery_points(rows)
    assert dict(got.dtypes)["last_good"] == "timestamp_ntz"
    assert sorted(map(tuple, got.collect())) == [("a", dt.datetime(2026, 11, 29, 2), 24.0, 2), ("b", None, None, 1), ("c", None, None, 0)]


def test_top_clients_matches_brute_force(spark):
    data = [(i, "image" if i % 3 else "agent", "s", 1, i, "s", f"c{i % 37}", "Completed", "2026-11-29 10:00:00",
             str((i * 7919) % 1000), "1") for i in range(600)]
    jobs = _rows(spark, data)
    got = [(r.fleet, r.rank, r.Client, r.bytes_protected) for r in backup.top_clients(jobs, k=5, spread=4).collect()]
    totals = {}
    for _, fleet, _, _, _, _, client, _, _, b, _ in data:
        totals[(fleet, client)] = totals.get((fleet, client), 0) + int(b)
    expect = []
    for fleet in sorted({f for f, _ in totals}):
        ranked = sorted(((-v, c) for (f, c), v in totals.items() if f == fleet))[:5]
        expect += [(fleet, i + 1, c, -v) for i, (v, c) in enumerate(ranked)]
    assert sorted(got) == sorted(expect)


def test_duration_quantiles_within_rank_tolerance(spark):
    data = [(1, "image", "s", 1, i, "hub", "c", "Completed", "2026-11-29 10:00:00", "1", str(i)) for i in range(1, 1001)]
    q = backup.duration_quantiles(_rows(spark, data)).first()
    assert q.n == 1000
    for value, p in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        assert abs(value - p * 1000) <= 10


def test_last_day_window(spark):
    rows = _rows(spark, [
        (1, "image", "s", 1, 1, "s", "c", "Completed", "2026-11-29 01:59:59", "1", "1"),
        (1, "image", "s", 1, 2, "s", "c", "Completed", "2026-11-29 02:00:00", "1", "1"),
        (1, "image", "s", 1, 3, "s", "c", "Completed", "2026-11-30 01:59:59", "1", "1"),
        (1, "image", "s", 1, 4, "s", "c", "Completed", None, "1", "1"),
    ])
    got = sorted(r.line_no for r in backup.last_day(rows, dt.datetime(2026, 11, 30, 2)).collect())
    assert got == [2, 3]


def test_page_chain_stops_at_break_and_repeat(spark):
    def page(rid, tenant, url, nxt, status=200, n=1):
        body = '{"results": [' + ",".join(['{"id": "g"}'] * n) + '], "paging": {"next": ' + (
            f'"{nxt}"' if nxt else "null") + "}}"
        return (rid, tenant, "storage_groups", url, "2026-11-30 03:00:00", status, body)

    rows = [page(1, "t1", "u?offset=0", "u?offset=1", n=2), page(2, "t1", "u?offset=1", "u?offset=2"),
            page(3, "t1", "u?offset=2", "u?offset=3", status=500), page(4, "t1", "u?offset=3", None),
            page(5, "t2", "v?offset=0", "v?offset=1"), page(6, "t2", "v?offset=1", "v?offset=0"),
            page(7, "t3", "w?offset=0", None)]
    df = spark.createDataFrame(rows, "reply_id bigint, tenant string, endpoint string, request_url string, "
                                     "fetched_at string, status int, body string") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    got = sorted((r.tenant, r.hop, r.request_url, r.groups) for r in page_chain(df).collect())
    assert got == [("t1", 0, "u?offset=0", 2), ("t1", 1, "u?offset=1", 1),
                   ("t2", 0, "v?offset=0", 1), ("t2", 1, "v?offset=1", 1), ("t3", 0, "w?offset=0", 1)]


def test_column_width(spark):
    df = spark.createDataFrame([("a" * 10,), ("b" * 300 + "   ",), (None,)], "c string")
    assert storage.column_width(df, "t", "c").first().width == 300
    assert storage.column_width(df.limit(1), "t", "c").first().width == 255
    assert storage.column_width(df.where("false"), "t", "c").first().width == 255
