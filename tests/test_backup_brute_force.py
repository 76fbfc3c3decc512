"""Backup report jobs against a plain-Python re-computation over the same landed tables."""

import csv
import datetime as dt
import io
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rackhouse.plans import backup
from rackhouse.sources.backup import report_rows


def _python_rows(base):
    reports = pd.read_parquet(os.path.join(base, "backup_reports.parquet"))
    lines = pd.read_parquet(os.path.join(base, "backup_report_lines.parquet"))
    ok = reports[reports.status == 200].set_index("report_id")
    rows = []
    for rid, grp in lines[lines.report_id.isin(ok.index)].groupby("report_id"):
        grp = grp.sort_values("line_no")
        header = next(csv.reader(io.StringIO(grp[grp.line_no == 0].line.iloc[0])))
        for _, r in grp[grp.line_no > 0].iterrows():
            if not r.line.strip():
                continue
            cells = next(csv.reader(io.StringIO(r.line)))
            rec = {h: (cells[i] if i < len(cells) and cells[i] != "" else None) for i, h in enumerate(header)}
            rec.update(report_id=rid, fleet=ok.loc[rid, "fleet"], queried=ok.loc[rid, "server"],
                       attempt=ok.loc[rid, "attempt"])
            rows.append(rec)
    return rows


def _python_merged(base):
    servers = pd.read_parquet(os.path.join(base, "backup_servers.parquet"))
    configured = {(f, s) for f, s in zip(servers.fleet, servers.server)}
    rows = _python_rows(base)
    p1 = [r for r in rows if r["attempt"] == 1]
    present = {(r["fleet"], r.get("Server")) for r in p1}
    missing = {k for k in configured if k not in present}
    p2 = [r for r in rows if r["attempt"] == 2 and (r["fleet"], r["queried"]) in missing]
    return configured, p1 + p2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_servers_and_failures_match_python(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    configured, merged = _python_merged(base)
    present = {(r["fleet"], r.get("Server")) for r in merged}
    expect_missing = sorted(k for k in configured if k not in present)
    got_missing = sorted((r.fleet, r.server) for r in backup.missing_backup_servers_job(spark, base).collect())
    assert got_missing == expect_missing

    lo, hi = backup.RUN_START - dt.timedelta(days=1), backup.RUN_START

    def in_window(r):
        try:
            t = dt.datetime.strptime(r.get("Start Time") or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False
        return lo <= t < hi

    jobs = [r for r in merged if in_window(r)]
    counts = Counter((r["fleet"], r.get("Server")) for r in jobs)
    failed = Counter((r["fleet"], r.get("Server")) for r in jobs if r.get("Status") == "Failed")
    got = {(r.fleet, r.Server): (r.jobs, r.failed) for r in backup.backup_failures_by_server_job(spark, base).collect()}
    assert got == {k: (n, failed.get(k, 0)) for k, n in counts.items()}
    assert backup.merge_retries_job(spark, base).count() == len(merged)


def test_lines_of_a_very_large_report_are_split(spark, scratch):
    """One report holds most lines; adaptive execution must be able to split it over several tasks."""
    text = F.when(F.col("id") % 2000 == 0, "Server,Client").otherwise(F.concat(F.lit("s,"), F.sha2(F.col("id").cast("string"), 256)))
    big = spark.range(0, 40000, 1, 16).select(F.when(F.col("id") < 36000, 0).otherwise(F.floor(F.col("id") / 2000)).alias("report_id"),
                                             F.when(F.col("id") == 0, 0).otherwise(F.col("id") % 2000).cast("int").alias("at"), "id", text.alias("line"))
    lines = big.where("at > 0 or id = 0 or id >= 36000").select("report_id", F.col("at").alias("line_no"), "line")
    lines.write.parquet(f"{scratch}/lines")
    reports = spark.range(20).select(F.col("id").alias("report_id"), F.lit("image").alias("fleet"), F.lit("s").alias("server"),
                                     F.lit(1).alias("attempt"), F.lit(200).alias("status"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
                "spark.sql.files.maxPartitionBytes": "200k"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = report_rows(reports, spark.read.parquet(f"{scratch}/lines"), ["Server", "Client"])
        assert len(rows.collect()) == lines.where("line_no > 0").count()
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
