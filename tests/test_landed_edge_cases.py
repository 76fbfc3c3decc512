"""Cases in landed data that once lost rows, changed values or stopped a job."""

import json
import os

from pyspark.sql import functions as F

from rackhouse.plans.assets import database_assets
from rackhouse.plans.estate import application_estate_job, server_reconciliation_job
from rackhouse.sinks.publish import keyed_layout
from rackhouse.sources.monitor import decimal_text, latest_metrics
from rackhouse.streaming.jobs import run_hourly_job_status


def test_readings_of_any_size_keep_their_digits(spark):
    values = [1e-19, 0.0012345678901234567, 231434741.27, 5.0, 0.0, -2.5, 1e19, 1.2345e22]
    got = spark.createDataFrame([(v,) for v in values], "x double").select("x", decimal_text(F.col("x")).alias("t")).collect()
    assert all(float(r.t) == r.x and "e" not in r.t.lower() for r in got)
    assert [r.t for r in got][2:6] == ["231434741.27", "5.0", "0.0", "-2.5"]


def test_only_numbers_are_readings(spark):
    stats = [{"statKey": {"key": f"k{i}"}, "data": [v]} for i, v in enumerate([True, "2.5", 2.5, 3, None])]
    body = json.dumps({"values": [{"stat-list": {"stat": stats}}]})
    replies = spark.createDataFrame([(1, "VM", "stats", "r", None, 200, body)],
                                    "reply_id bigint, resource_kind string, endpoint string, resource_id string, page int, status int, body string") \
        .withColumn("fetched_at", F.lit("2026-01-01").cast("timestamp_ntz"))
    got = latest_metrics(replies, {"VM": [f"k{i}" for i in range(5)]}).collect()
    assert {r.name: r.value for r in got} == {"k0": None, "k1": None, "k2": 2.5, "k3": 3.0, "k4": None}


def _database_pages(spark, records):
    return spark.createDataFrame([(1, "data", "vw_db_inventory", 0, 200, json.dumps({"data": records}))],
                                 "page_id bigint, endpoint string, view_name string, skip int, status int, body string") \
        .withColumn("fetched_at", F.lit("2026-01-01").cast("timestamp_ntz"))


def test_objects_stay_whole_where_keys_are_data(spark, monkeypatch):
    monkeypatch.setattr("rackhouse.sources.assets.MOST_COLUMNS", 10)
    records = [{"Asset_ID": str(i), "Load": {f"server {i}": {"a": i, "b": None}}, "Host": {"Name": "h"}} for i in range(12)]
    rows = database_assets(_database_pages(spark, records)).collect()
    assert {r["Asset_ID"]: (json.loads(r["Load"]), json.loads(r["Host"])) for r in rows} == {r["Asset_ID"]: (r["Load"], r["Host"]) for r in records}


def test_estate_reports_with_drifting_asset_keys(spark, data_root, scratch):
    """No application id in one view and numbers in another, databases without hosts, hardware without names."""
    base = f"{scratch}/landed"
    os.mkdir(base)
    for table in os.listdir(f"{data_root}/sf0.001"):
        if table != "asset_pages.parquet":
            os.symlink(f"{data_root}/sf0.001/{table}", f"{base}/{table}")
    views = {"vw_db_inventory": [{"Asset_ID": "d", "App_ID": 77}], "vw_middleware_inventory": [{"Asset_ID": "m", "SS_Name": "x 1 on Mid1.corp"}],
             "vw_hardware_inventory": [{"Asset_ID": "h"}], "vw_app_inventory": [{"App_ID": "77", "App_Name": "Pay"}, {"App_Name": "None"}]}
    rows = [(i, "data", view, 0, 200, json.dumps({"data": records})) for i, (view, records) in enumerate(views.items())]
    (spark.createDataFrame(rows, "page_id bigint, endpoint string, view_name string, skip int, status int, body string")
     .withColumn("fetched_at", F.lit("2026-01-01").cast("timestamp_ntz")).write.parquet(f"{base}/asset_pages.parquet"))
    found = application_estate_job(spark, base).where("app_id = '77'").collect()
    assert [(r["app_name"], r["registered"], r["databases"], r["middleware"]) for r in found] == [("Pay", True, 1, 0)]
    assert server_reconciliation_job(spark, base).where("in_middleware").select("name").collect() == [("mid1",)]


def test_asset_records_with_drifting_keys(spark):
    got = database_assets(_database_pages(spark, [{"Asset_ID": "a", "Owner": "x", "owner": "y", "Owner's": {"d.e": 1}}])).collect()
    assert (got[0]["Asset_ID"], got[0]["Owner"], got[0]["Owner's.d.e"], got[0]["DB_Version_Short"]) == ("a", "x", 1, None)
    assert database_assets(_database_pages(spark, [])).count() == 0


def test_a_common_key_fills_several_files(spark):
    rows = spark.range(4000).select(F.lit("one").alias("k"), "id")
    sizes = keyed_layout(rows, "k", 4).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 4


def test_lines_wait_for_a_header_that_arrives_later(spark, scratch):
    schema = "report_id bigint, line_no int, line string"
    stream, out, checkpoint = (os.path.join(scratch, name) for name in ("lines", "out", "checkpoint"))
    (spark.createDataFrame([(1, "image", 200)], "report_id bigint, fleet string, status int")
     .withColumn("fetched_at", F.lit("2026-11-30 02:00:00").cast("timestamp_ntz")).write.parquet(f"{scratch}/backup_reports.parquet"))

    def land(*lines):  # made-up report lines
        spark.createDataFrame([(1, *line) for line in lines], schema).coalesce(1).write.mode("append").parquet(stream)
        return {(r.fleet, str(r.window_start), r.Status): r.jobs
                for r in run_hourly_job_status(spark, scratch, out, checkpoint, stream).collect()}

    assert land((1, "Failed,x,2026-11-29 10:05:00")) == {}
    found = land((0, "Status,Extra,Start Time"), (2, "Failed,y,2026-11-29 10:06:00"))
    assert found == {("image", "2026-11-29 10:00:00", "Failed"): 2}
    assert land((3, "Failed,y,2026-12-09 10:06:00")) == {**found, ("image", "2026-12-09 10:00:00", "Failed"): 1}
    # The first window is closed now and stays as it was.
    assert land((4, "Failed,y,2026-12-09 11:06:00"))[("image", "2026-11-29 10:00:00", "Failed")] == 2
