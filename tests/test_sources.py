import json

from pyspark.sql import functions as F

from rackhouse.sources import assets, backup, monitor
from rackhouse.sources.delimited import delimited_records


def test_xml_node_ids_one_many_empty_and_truncated(spark):
    rows = [(1, "f", "s1", "nodes", None, 200, "<nodes><node><id>a</id></node></nodes>"),
            (2, "f", "s2", "nodes", None, 200, "<nodes><node><id>b</id></node><node><id>c</id></node></nodes>"),
            (3, "f", "s3", "nodes", None, 200, "<nodes/>"),
            (4, "f", "s4", "nodes", None, 200, "<nodes><node><id>d</id"),
            (5, "f", "s5", "nodes", None, 500, "<nodes><node><id>e</id></node></nodes>"),
            (6, "f", "s6", "nodes", None, 200, "<nodes><node><name>x</name></node></nodes>")]
    df = spark.createDataFrame(rows, "reply_id bigint, fleet string, server string, call string, node_id string, "
                                     "status int, body string")
    got = sorted((r.server, r.node_id) for r in backup.xml_node_ids(df).collect())
    assert got == [("s1", "a"), ("s2", "b"), ("s2", "c")]


def test_xml_report_links(spark):
    rows = [(1, "f", "s1", "report", "n1", 201, "<report><id>1</id><link>http://x/1</link></report>"),
            (2, "f", "s1", "report", "n2", 500, "<error/>"),
            (3, "f", "s1", "report", "n3", 201, "<report><id>1</id><link>http://x/1</li"),
            (4, "f", "s1", "report", "n4", 201, "<report><id>1</id></report>")]
    df = spark.createDataFrame(rows, "reply_id bigint, fleet string, server string, call string, node_id string, "
                                     "status int, body string")
    assert [(r.reply_id, r.link) for r in backup.xml_report_links(df).collect()] == [(1, "http://x/1")]


def test_delimited_records_align_by_header_and_quote(spark):
    # made-up report lines for the test
    lines = spark.createDataFrame([
        (1, 0, "a,b"), (1, 1, "1,2"), (1, 2, ""),
        (2, 0, "b,a,c"), (2, 1, '"x, y",3,"say ""hi"""'), (2, 2, "5,6,"),
    ], "report_id bigint, line_no int, line string")
    out = delimited_records(lines, ["report_id"], None).orderBy("report_id", "line_no").collect()
    assert [(r.a, r.b, r.c) for r in out] == [("1", "2", None), ("3", "x, y", 'say "hi"'), ("6", "5", None)]


def _stats_body(stats):
    return json.dumps({"values": [{"resourceId": "r", "stat-list": {"stat": stats}}]})


def test_latest_metrics_rules(spark):
    ok = _stats_body([{"statKey": {"key": "a"}, "data": [1.5, 2]}, {"statKey": {"key": "x"}, "data": []},
                      {"statKey": {"key": "b"}, "data": "n/a"}])
    empty_wanted = _stats_body([{"statKey": {"key": "a"}, "data": []}])
    old = _stats_body([{"statKey": {"key": "a"}, "data": [9.0]}])
    rows = [(1, "VirtualMachine", "stats", "r1", None, "2026-11-30 02:00:00", 200, old),
            (2, "VirtualMachine", "stats", "r1", None, "2026-11-30 03:00:00", 200, ok),
            (3, "VirtualMachine", "stats", "r1", None, "2026-11-30 04:00:00", 500, old),
            (4, "VirtualMachine", "stats", "r2", None, "2026-11-30 02:00:00", 200, empty_wanted),
            (5, "VirtualMachine", "stats", "r3", None, "2026-11-30 02:00:00", 200, '{"values": []}'),
            (6, "VirtualMachine", "stats", "r4", None, "2026-11-30 05:00:00", 200, '{"values": [')]
    df = spark.createDataFrame(rows, "reply_id bigint, resource_kind string, endpoint string, resource_id string, "
                                     "page int, fetched_at string, status int, body string") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    got = [(r.resource_id, r.pos, r.name, r.value)
           for r in monitor.latest_metrics(df, {"VirtualMachine": ["a", "b"]}).orderBy("resource_id", "pos").collect()]
    assert got == [("r1", 0, "a", 1.5), ("r1", 1, "b", None)]


def test_flatten_drifting_records(spark):
    recs = ['{"Asset_ID": "A1", "Host": {"Name": "h1.x", "Site": {"Code": "S1"}}, "Owners": ["o1"], "Meta": {}}',
            '{"Asset_ID": "A2", "Host": {"Name": null}, "Extra": 5, "DB_Version_Number": 19}',
            '{"Asset_ID": "A3", "DB_Version_Number": "7.10"}']
    df = spark.createDataFrame([(i, r) for i, r in enumerate(recs)], "pos int, j string") \
        .select("pos", F.parse_json("j").alias("record"))
    flat = assets.flatten_records(df, ["pos"], text_paths=("DB_Version_Number",)).orderBy("pos")
    assert set(flat.columns) == {"pos", "Asset_ID", "Host.Name", "Host.Site.Code", "Owners", "Extra",
                                 "DB_Version_Number"}
    rows = flat.collect()
    assert [r["Host.Name"] for r in rows] == ["h1.x", None, None]
    assert [r["Owners"] for r in rows] == ['["o1"]', None, None]
    assert [r["DB_Version_Number"] for r in rows] == [None, "19", "7.10"]
    assert dict(flat.dtypes)["Extra"] == "bigint"
    paths = assets.key_paths(df, ["pos"]).groupBy(F.array_join("path", ".").alias("p")).count().collect()
    assert {r.p: r["count"] for r in paths} == {"Asset_ID": 3, "Host.Name": 2, "Host.Site.Code": 1, "Owners": 1,
                                                "Extra": 1, "DB_Version_Number": 2}


def test_code_for_delimited_lines_is_small_enough_to_be_compiled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    names = [f"c{i}" for i in range(12)]
    lines = session.createDataFrame([(1, 0, ",".join(names)), (1, 1, ",".join(["2026-11-30"] * 12))], "file_id int, line_no int, line string")
    rows = delimited_records(lines, ["file_id"], names)
    rows = rows.where(F.try_to_timestamp("c5", F.lit("yyyy-MM-dd")).between("2026-01-01", "2027-01-01"))
    assert rows.count() == 1
    stages = rows._jdf.queryExecution().debug().codegenToSeq()
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    # The JVM interprets methods of 8,000 bytes and more for ever, which is many times slower.
    assert max(sizes) < 8000
