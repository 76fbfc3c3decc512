"""Backup jobs: two report passes per fleet, the retry worklist, missing servers and job reports.

A configured server is missing after the first pass when no job row of its fleet's first-pass
reports names it exactly in the `Server` cell. Second-pass reports count only for such servers, and
each report is counted once: first-pass rows are never re-added and survive an empty second pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackhouse.functions import short_hostname
from rackhouse.operators.intervals import peak_overlap
from rackhouse.operators.reshape import q
from rackhouse.sources import backup as src
from rackhouse.sources.landing import read_table

# Start of the nightly run the landed reports belong to; "last day" is the day before it.
RUN_START = dt.datetime(2026, 11, 30, 2, 0, 0)

JOB_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def job_time(c: str | Column) -> Column:
    """A report time cell as TIMESTAMP_NTZ, NULL when it does not parse."""
    col = q(c) if isinstance(c, str) else c
    return F.try_to_timestamp(col, F.lit(JOB_TIME_FORMAT)).cast("timestamp_ntz")


def configured_servers(servers: DataFrame) -> DataFrame:
    return servers.select("fleet", "server").distinct()


def first_pass(reports: DataFrame) -> DataFrame:
    return reports.where(F.col("attempt") == 1)


def missing_after(servers: DataFrame, rows: DataFrame) -> DataFrame:
    """Configured (fleet, server) with no row of that fleet whose `Server` cell equals it exactly."""
    present = rows.select("fleet", F.col("Server").alias("server")).where(F.col("server").isNotNull()).distinct()
    return configured_servers(servers).join(present, ["fleet", "server"], "left_anti")


def missing_first(servers: DataFrame, reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Configured servers that no row of the first-pass reports names."""
    return missing_after(servers, src.report_rows(first_pass(reports), lines, ["Server"]))


def second_pass(reports: DataFrame, missing: DataFrame) -> DataFrame:
    """Second-pass reports of servers still missing after the first pass."""
    return reports.where(F.col("attempt") == 2).join(missing, ["fleet", "server"], "left_semi").select(reports.columns)


def merge_retries(servers: DataFrame, reports: DataFrame, lines: DataFrame) -> DataFrame:
    """First-pass rows plus second-pass rows of servers still missing after the first pass.

    Which reports count is settled on the small report table, so one pass over the lines reads both.
    """
    counted = first_pass(reports).union(second_pass(reports, missing_first(servers, reports, lines)))
    return src.report_rows(counted, lines)


def last_day(rows: DataFrame, as_of: dt.datetime = RUN_START, days: int = 1) -> DataFrame:
    """Rows whose Start Time lies in `[as_of - days, as_of)`."""
    start = job_time("Start Time")
    hi = F.lit(as_of).cast("timestamp_ntz")
    lo = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    return rows.where((start >= lo) & (start < hi))


def backup_jobs(servers: DataFrame, reports: DataFrame, lines: DataFrame, as_of: dt.datetime = RUN_START) -> DataFrame:
    """The published backup job rows: merged passes limited to the last day before `as_of`."""
    return last_day(merge_retries(servers, reports, lines), as_of)


def distinct_servers(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct (fleet, Server) of first-pass rows; case and spaces distinguish names."""
    return src.report_rows(first_pass(reports), lines, ["Server"]).select("fleet", "Server").distinct()


def retry_worklist(missing: DataFrame, links: DataFrame) -> DataFrame:
    """Report links of servers missing after the first pass: what the second pass fetches."""
    return links.join(missing, ["fleet", "server"], "left_semi").select("fleet", "server", "node_id", "link")


def missing_servers(servers: DataFrame, reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Configured servers with no job row in the counted reports of both passes (before any time window)."""
    missing = missing_first(servers, reports, lines)
    return missing_after(missing, src.report_rows(second_pass(reports, missing), lines, ["Server"]))


def failures_by_server(jobs: DataFrame) -> DataFrame:
    """Jobs, completions, failures and misses per (fleet, Server), with the success rate."""
    status = F.col("Status")
    completed = status.isin("Completed", "Completed with Exceptions")
    agg = jobs.groupBy("fleet", "Server").agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if(completed).alias("completed"),
        F.count_if(status == "Failed").alias("failed"), F.count_if(status == "Missed").alias("missed"))
    return agg.withColumn("success_rate", F.col("completed") / F.col("jobs"))


def volume_by_day(rows: DataFrame) -> DataFrame:
    """Jobs and protected bytes per (fleet, Server, start day)."""
    start = job_time("Start Time")
    return (rows.where(start.isNotNull())
                .groupBy("fleet", "Server", F.to_date(start).alias("day"))
                .agg(F.count(F.lit(1)).alias("jobs"),
                     F.coalesce(F.sum(q("Bytes Protected").try_cast("bigint")), F.lit(0)).cast("bigint")
                     .alias("bytes_protected")))


def approx_distinct_clients(jobs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clients per (fleet, Server) with HyperLogLog++ (relative error `rsd`)."""
    return jobs.groupBy("fleet", "Server").agg(
        F.approx_count_distinct("Client", rsd).cast("double").alias("clients"))


def duration_quantiles(jobs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of job durations per (fleet, Server).

    The sketch is merged map-side, so a server holding a large share of all jobs is no hot spot;
    rank error is at most n / `accuracy`.
    """
    d = q("Duration (s)").try_cast("double")
    rows = jobs.where(d.isNotNull()).withColumn("_d", d)
    return rows.groupBy("fleet", "Server").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_d", [0.5, 0.9, 0.99], accuracy).alias("_p")
    ).select("fleet", "Server", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
             F.col("_p")[2].alias("p99"))


def top_clients(jobs: DataFrame, k: int = 20, spread: int = 64) -> DataFrame:
    """The `k` clients per fleet that protected the most bytes; ties by client text.

    Per-client totals are aggregated map-side; the ranking runs first within `spread` hash buckets
    of each fleet, keeping each bucket's top `k`, so no single task ranks a whole fleet.
    """
    totals = (jobs.where(F.col("Client").isNotNull())
                  .groupBy("fleet", "Client")
                  .agg(F.coalesce(F.sum(q("Bytes Protected").try_cast("bigint")), F.lit(0)).cast("bigint")
                       .alias("bytes_protected"), F.count(F.lit(1)).alias("jobs")))
    order = [F.col("bytes_protected").desc(), F.col("Client").asc()]
    bucket = F.pmod(F.xxhash64("Client"), F.lit(spread))
    local = totals.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("fleet", "_b").orderBy(*order))).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("fleet").orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k).select("fleet", "rank", "Client", "bytes_protected", "jobs")


def client_recovery_points(rows: DataFrame, as_of: dt.datetime = RUN_START) -> DataFrame:
    """Each client's last good backup, its age in hours at `as_of`, and the backups failed or missed since.

    Only backup jobs with a client and a readable start time count. A client without a good backup has
    NULL for the first two and all its failures in the third. Failures are first counted per client and
    start time, so a client with very many jobs is combined map-side and never gathered row by row.
    """
    start = job_time("Start Time")
    good = F.col("Status").isin("Completed", "Completed with Exceptions")
    jobs = rows.where((q("Job Type") == "Backup") & F.col("Client").isNotNull() & start.isNotNull())
    times = jobs.groupBy("Client", start.alias("start")).agg(
        F.coalesce(F.bool_or(good), F.lit(False)).alias("good"), F.count_if(F.col("Status").isin("Failed", "Missed")).alias("failed"))
    last = times.groupBy("Client").agg(F.max(F.when(F.col("good"), F.col("start"))).alias("last_good"))
    since = F.col("last_good").isNull() | (F.col("start") > F.col("last_good"))
    age = (F.lit(as_of).cast("timestamp_ntz") - F.col("last_good")).cast("interval second").cast("decimal(20,6)").cast("double")
    return (times.join(last, "Client").groupBy("Client", "last_good")
                 .agg(F.coalesce(F.sum(F.when(since, F.col("failed"))), F.lit(0)).alias("failed_since"))
                 .select("Client", "last_good", (age / 3600).alias("hours_since"), "failed_since"))


def backup_concurrency(rows: DataFrame) -> DataFrame:
    """The most jobs each backup server ran at once, when that was first and for how many seconds in all."""
    jobs = rows.select("fleet", F.lower("Server").alias("server"), job_time("Start Time").alias("start"), job_time("End Time").alias("end"))
    return peak_overlap(jobs.where("server is not null"), ["fleet", "server"]).withColumnRenamed("intervals", "jobs")


def backup_clients(client_rows: DataFrame) -> DataFrame:
    """Dedup-appliance client rows with repeated headers removed and the short client name added."""
    from rackhouse.operators.reshape import drop_repeated_headers
    cells = [c for c in client_rows.columns if c not in ("file_id", "host", "line_no")]
    clean = drop_repeated_headers(client_rows, cells)
    return clean.withColumn("ClientName", short_hostname(q("Client")))


def client_job_summary(clients: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per short client name: appliance rows, and jobs and failures from the backup reports."""
    a = clients.groupBy(F.col("ClientName").alias("name")).agg(F.count(F.lit(1)).alias("appliance_rows"))
    j = (jobs.withColumn("name", short_hostname(q("Client")))
             .groupBy("name").agg(F.count(F.lit(1)).alias("jobs"), F.count_if(F.col("Status") == "Failed").alias("failed")))
    both = a.join(j, a["name"].eqNullSafe(j["name"]), "full")
    return both.select(F.coalesce(a["name"], j["name"]).alias("name"),
                       F.coalesce(F.col("appliance_rows"), F.lit(0)).alias("appliance_rows"),
                       F.coalesce(F.col("jobs"), F.lit(0)).alias("jobs"),
                       F.coalesce(F.col("failed"), F.lit(0)).alias("failed"))


# ---- jobs over landed tables -------------------------------------------------------------

def _landed(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "backup_reports"), read_table(spark, base_dir, "backup_report_lines")


def _servers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "backup_servers")


def xml_node_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.xml_node_ids(read_table(spark, base_dir, "backup_replies"))


def xml_report_links_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.xml_report_links(read_table(spark, base_dir, "backup_replies"))


def distinct_servers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_servers(*_landed(spark, base_dir))


def retry_worklist_job(spark: SparkSession, base_dir: str) -> DataFrame:
    links = src.xml_report_links(read_table(spark, base_dir, "backup_replies"))
    return retry_worklist(missing_first(_servers(spark, base_dir), *_landed(spark, base_dir)), links)


def merge_retries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    merged = merge_retries(_servers(spark, base_dir), *_landed(spark, base_dir))
    return merged.select("report_id", "attempt", "Server", "Client", "Status")


def backup_jobs_job(spark: SparkSession, base_dir: str, fleet: str | None = None,
                    as_of: dt.datetime = RUN_START) -> DataFrame:
    jobs = backup_jobs(_servers(spark, base_dir), *_landed(spark, base_dir), as_of)
    return jobs if fleet is None else jobs.where(F.col("fleet") == fleet)


def missing_backup_servers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_servers(_servers(spark, base_dir), *_landed(spark, base_dir))


def backup_failures_by_server_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return failures_by_server(backup_jobs_job(spark, base_dir))


def backup_volume_by_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return volume_by_day(merge_retries(_servers(spark, base_dir), *_landed(spark, base_dir)))


def approx_distinct_clients_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_clients(backup_jobs_job(spark, base_dir))


def job_duration_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duration_quantiles(backup_jobs_job(spark, base_dir))


def top_clients_by_volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_clients(backup_jobs_job(spark, base_dir))


def client_recovery_points_job(spark: SparkSession, base_dir: str, as_of: dt.datetime = RUN_START) -> DataFrame:
    return client_recovery_points(merge_retries(_servers(spark, base_dir), *_landed(spark, base_dir)), as_of)


def backup_concurrency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return backup_concurrency(merge_retries(_servers(spark, base_dir), *_landed(spark, base_dir)))


def client_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Appliance client report lines parsed by their own (`;`-separated) headers."""
    from rackhouse.sources.delimited import delimited_records
    lines = read_table(spark, base_dir, "client_report_lines")
    return delimited_records(lines, ["file_id"], None, sep=";", keep=["host"])


def backup_clients_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return backup_clients(client_rows(spark, base_dir))


def client_job_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return client_job_summary(backup_clients_job(spark, base_dir), backup_jobs_job(spark, base_dir))
