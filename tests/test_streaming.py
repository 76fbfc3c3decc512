import datetime as dt
import os
import random

from pyspark.sql import functions as F

from rackhouse.streaming.jobs import cells, run_failure_bursts, run_hourly_job_status, run_latest_replies


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_hourly_counts_match_batch_and_survive_restart(spark, scratch):
    base = os.path.join(scratch, "landed")
    spark.createDataFrame([(1, "image", 200), (2, "agent", 200)], "report_id bigint, fleet string, status int") \
        .withColumn("fetched_at", F.lit("2026-11-30 02:00:00").cast("timestamp_ntz")).write.parquet(f"{base}/backup_reports.parquet")
    # made-up report lines for the test; report 2 has another column order
    first = [(1, 0, "Server,Status,Start Time"), (1, 1, "s,Completed,2026-11-29 10:05:00"),
             (1, 2, "s,Completed,2026-11-29 10:55:00"), (1, 3, "s,Failed,2026-11-29 11:00:00"),
             (2, 0, "Start Time,Status,Server"), (2, 1, "2026-11-29 10:10:00,Completed,t"), (2, 2, "bad,Failed,t")]
    later = [(1, 4, "s,Completed,2026-11-25 10:30:00"), (2, 3, "2026-11-29 10:20:00,Completed,t")]
    schema = "report_id bigint, line_no int, line string"
    _land(spark, first + later, schema, f"{base}/backup_report_lines.parquet")
    stream_dir = os.path.join(scratch, "stream")
    _land(spark, first, schema, stream_dir)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    got1 = {(r.fleet, str(r.window_start), r.Status): r.jobs
            for r in run_hourly_job_status(spark, base, out, ck, stream_dir).collect()}
    assert got1 == {("image", "2026-11-29 10:00:00", "Completed"): 2, ("image", "2026-11-29 11:00:00", "Failed"): 1,
                    ("agent", "2026-11-29 10:00:00", "Completed"): 1}
    _land(spark, later, schema, stream_dir)
    got2 = {(r.fleet, str(r.window_start), r.Status): r.jobs
            for r in run_hourly_job_status(spark, base, out, ck, stream_dir).collect()}
    assert got2 == {**got1, ("image", "2026-11-25 10:00:00", "Completed"): 1,
                    ("agent", "2026-11-29 10:00:00", "Completed"): 2}


def test_latest_reply_upsert_ignores_older_and_repeats(spark, scratch):
    schema = ("reply_id bigint, resource_kind string, endpoint string, resource_id string, page int, "
              "fetched_at timestamp_ntz, status int, body string")
    folder = os.path.join(scratch, "replies")
    rows = [(1, "VirtualMachine", "stats", "r1", None, "2026-11-30 03:00:00", 200, "{}"),
            (2, "VirtualMachine", "properties", "r1", None, "2026-11-30 03:00:00", 500, "{}")]

    def land(rs):
        spark.createDataFrame(rs, schema.replace("timestamp_ntz", "string")) \
            .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz")).coalesce(1) \
            .write.mode("append").parquet(folder)

    land(rows)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    assert [(r.endpoint, r.reply_id) for r in run_latest_replies(spark, scratch, out, ck, folder).collect()] == [
        ("stats", 1)]
    land([(0, "VirtualMachine", "stats", "r1", None, "2026-11-30 02:00:00", 200, "{}"), rows[0],
          (3, "VirtualMachine", "properties", "r1", None, "2026-11-30 02:30:00", 200, "{\"property\": []}")])
    got = sorted((r.endpoint, r.reply_id) for r in run_latest_replies(spark, scratch, out, ck, folder).collect())
    assert got == [("properties", 3), ("stats", 1)]


def test_cells_of_a_line(spark):
    lines = ["a,b", ",", '"x, ""y""",,z', "", '"two\nlines",b', '"",a"b']
    got = spark.createDataFrame([(line,) for line in lines], "line string").select(cells(F.col("line"))).collect()
    assert [r[0] for r in got] == [["a", "b"], ["", ""], ['x, "y"', "", "z"], [""], ["two\nlines", "b"], ["", 'a"b']]


def test_failure_bursts_match_plain_runs_in_any_order_and_after_restarts(spark, scratch):
    """Made-up jobs over twelve days; the last day closes the bursts of the first ones."""
    draw, first = random.Random(3), dt.datetime(2026, 11, 1)
    spark.createDataFrame([(1, "image", 200), (2, "agent", 200), (3, "agent", 500)], "report_id bigint, fleet string, status int") \
        .withColumn("fetched_at", F.lit("2026-11-30 02:00:00").cast("timestamp_ntz")).write.parquet(f"{scratch}/backup_reports.parquet")
    jobs = [(draw.choice([1, 1, 1, 2, 3]), draw.choice(["a", "b", "B", ""]), draw.choice(["Failed", "Missed", "Completed", "failed"]),
             first + dt.timedelta(minutes=15 * draw.randrange(4 * 24 * 5))) for _ in range(900)]
    jobs += [(1, "a", "Failed", first + dt.timedelta(days=4, hours=20 + h)) for h in range(3)]  # gaps of exactly an hour
    late = [(1, "b", "Failed", first + dt.timedelta(days=12, minutes=m)) for m in (0, 59, 60, 60)]
    expected, runs = {}, {}
    for report, client, status, start in sorted(jobs + late, key=lambda j: j[3]):
        if report < 3 and client and status in ("Failed", "Missed"):
            key = ("image", "agent")[report - 1], client
            run = runs.get(key)
            if not run or start - run[1] >= dt.timedelta(hours=1):
                run = runs[key] = [start, start, 0]
                expected.setdefault(key, []).append(run)
            run[1:] = start, run[2] + 1
    expected = {(*key, *run) for key, found in expected.items() for run in found if run[2] >= 3}
    lines = [(r, n, f"{c},{s},{t}") for n, (r, c, s, t) in enumerate(jobs, 1)]
    stream, out, checkpoint = (os.path.join(scratch, name) for name in ("lines", "out", "checkpoint"))
    draw.shuffle(lines)
    parts = [lines[:400], [(r, 0, "Client,Status,Start Time") for r in (1, 2, 3)] + lines[400:],
             [(r, 5000 + n, f"{c},{s},{t}") for n, (r, c, s, t) in enumerate(late)], [(1, 6000, "c,Completed,2026-11-13 05:00:00")]]
    for part in parts:
        _land(spark, part, "report_id bigint, line_no int, line string", stream)
        got = run_failure_bursts(spark, scratch, out, checkpoint, stream).collect()
    assert len(got) == len(expected) > 20 and set(map(tuple, got)) == expected
    assert 0 < spark.read.parquet(f"{out}/closed").where("failures >= 3").count() < len(expected)
