"""Jobs over landing folders read as streams: hourly backup job counts, bursts of failed jobs and latest monitoring replies.

All keep their state in Spark's state store and resume from their checkpoint after a stop. The two backup
jobs run in two steps: report lines meet their report's header and become job rows, which are then grouped
by event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.plans.backup import job_time
from rackhouse.sources.landing import json_body, read_table
from rackhouse.streaming.keyed_table import read_current, upsert_writer

LINES_SCHEMA = "report_id bigint, line_no int, line string"
MONITOR_SCHEMA = ("reply_id bigint, resource_kind string, endpoint string, resource_id string, page int, "
                  "fetched_at timestamp_ntz, status int, body string")
LATENESS = "7 days"  # how far behind the latest time seen a row may be and still count
ROWS_SCHEMA = "fleet string, start timestamp, Client string, Status string"
BURST_SCHEMA = "fleet string, Client string, burst_start timestamp, burst_end timestamp, failures bigint"
HOURLY_SCHEMA = "fleet string, window_start timestamp, Status string, jobs bigint"
LATEST_SCHEMA = "resource_id string, endpoint string, resource_kind string, reply_id bigint, fetched_at timestamp_ntz"


def cells(line: Column) -> Column:
    """The cells of one comma-separated line, however many; quoted ones without their quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r'(?s),("(?:[^"]|"")*"|[^,]*)'), F.lit(1))
    return F.transform(found, lambda c: F.when(c.rlike(r'(?s)^".*"$'), F.replace(F.substr(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"')))
                       .otherwise(c))


def run_job_rows(spark: SparkSession, base_dir: str, out_path: str, checkpoint: str, lines_path: str | None = None) -> None:
    """Add the job rows of all report lines available now to the folder `out_path`: fleet, start, Client, Status.

    Lines and headers of a report may arrive in any order. Each waits for the other in Spark's state store,
    until reports fetched over `LATENESS` later have been seen. Rows without a readable Start Time are left out.
    """
    reports = read_table(spark, base_dir, "backup_reports").where(F.col("status") == 200)
    about = reports.select("report_id", "fleet", F.col("fetched_at").cast("timestamp").alias("fetched_at"))

    def arriving(wanted: Column, name: str) -> DataFrame:
        lines = landing_stream(spark, LINES_SCHEMA, lines_path or f"{base_dir}/backup_report_lines.parquet")
        return (lines.where(wanted).join(about, "report_id").withWatermark("fetched_at", LATENESS)
                     .select("report_id", "fetched_at", "fleet", cells(F.col("line")).alias(name)))

    report = ["report_id", "fetched_at"]
    headers = arriving(F.col("line_no") == 0, "names").drop("fleet").dropDuplicates(report)
    lines = arriving((F.col("line_no") > 0) & (F.trim("line") != ""), "found")

    def cell(name: str) -> Column:
        place = F.array_position("names", F.lit(name)).cast("int")
        return F.nullif(F.when(place > 0, F.get("found", place - 1)), F.lit(""))

    rows = lines.join(headers, report).select(
        "fleet", job_time(cell("Start Time")).cast("timestamp").alias("start"), cell("Client").alias("Client"), cell("Status").alias("Status"))
    append_available(rows.where("start is not null"), out_path, checkpoint)


def append_available(rows: DataFrame, out_path: str, checkpoint: str) -> None:
    """Run a stream over all input available now and append what it emits to a Parquet folder, each row once."""
    (rows.writeStream.format("parquet").outputMode("append").option("path", out_path)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Jobs per fleet, hour of start and status, of a stream or a table of job rows."""
    counts = rows.groupBy("fleet", F.window("start", "1 hour").alias("hour"), "Status").agg(F.count(F.lit(1)).alias("jobs"))
    return counts.select("fleet", F.col("hour.start").alias("window_start"), "Status", "jobs")


def failure_bursts(rows: DataFrame) -> DataFrame:
    """Runs of failed or missed jobs of one client that start less than an hour apart, of a stream or a table."""
    failed = rows.where(F.col("Status").isin("Failed", "Missed") & F.col("Client").isNotNull())
    # Start times are whole seconds, so a gap of exactly one hour is already too long.
    bursts = failed.groupBy("fleet", "Client", F.session_window("start", "3599 seconds 500 milliseconds").alias("burst")).agg(
        F.min("start").alias("burst_start"), F.max("start").alias("burst_end"), F.count(F.lit(1)).alias("failures"))
    return bursts.select("fleet", "Client", "burst_start", "burst_end", "failures")


def latest_replies(replies: DataFrame) -> DataFrame:
    """Streaming latest usable properties/stats reply per (resource_id, endpoint).

    The state keeps the greatest (fetched_at, reply_id) per key, so an older reply arriving later
    or an exact re-landing changes nothing.
    """
    usable = (replies.where(F.col("endpoint").isin("properties", "stats") & (F.col("status") == 200))
                     .where(json_body("body").isNotNull()))
    best = usable.groupBy("resource_id", "endpoint").agg(
        F.max(F.struct("fetched_at", "reply_id", "resource_kind")).alias("m"))
    return best.select("resource_id", "endpoint", "m.resource_kind", "m.reply_id", "m.fetched_at")


def landing_stream(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """A file stream over a landing folder of parquet files, or over one landed parquet file.

    A single file is addressed through a one-file glob, since the stream source treats a plain
    path as the folder that new files arrive in.
    """
    import os
    if not os.path.isdir(path) and not any(ch in path for ch in "*?[{"):
        path = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).parquet(path)


def run_hourly_job_status(spark: SparkSession, base_dir: str, out_path: str, checkpoint: str,
                          lines_path: str | None = None) -> DataFrame:
    """Run the hourly count over all report lines available now; return all windows counted so far.

    A window is appended to `closed` once the watermark passes it. Those still open are counted from the job
    rows that start after the last closed one.
    """
    run_job_rows(spark, base_dir, f"{out_path}/rows", f"{checkpoint}/rows", lines_path)
    arriving = spark.readStream.schema(ROWS_SCHEMA).parquet(f"{out_path}/rows").withWatermark("start", LATENESS)
    append_available(hourly_counts(arriving), f"{out_path}/closed", f"{checkpoint}/closed")
    closed = spark.read.schema(HOURLY_SCHEMA).parquet(f"{out_path}/closed")
    last = closed.agg(F.max("window_start")).first()[0]
    rows = spark.read.schema(ROWS_SCHEMA).parquet(f"{out_path}/rows")
    still_open = rows if last is None else rows.where(F.date_trunc("hour", "start") > F.lit(last))
    return closed.unionByName(hourly_counts(still_open))


def run_failure_bursts(spark: SparkSession, base_dir: str, out_path: str, checkpoint: str,
                       lines_path: str | None = None, least: int = 3) -> DataFrame:
    """Find bursts of at least `least` failures in all report lines available now; return all found so far.

    A burst is appended to `closed` once no late row can join it any more, short ones too. A client's bursts
    that are still open lie after its last closed one and are read from the job rows.
    """
    run_job_rows(spark, base_dir, f"{out_path}/rows", f"{checkpoint}/rows", lines_path)
    arriving = spark.readStream.schema(ROWS_SCHEMA).parquet(f"{out_path}/rows").withWatermark("start", LATENESS)
    append_available(failure_bursts(arriving), f"{out_path}/closed", f"{checkpoint}/closed")
    closed = spark.read.schema(BURST_SCHEMA).parquet(f"{out_path}/closed")
    last = closed.groupBy("fleet", "Client").agg(F.max("burst_end").alias("last"))
    rows = spark.read.schema(ROWS_SCHEMA).parquet(f"{out_path}/rows").join(last, ["fleet", "Client"], "left")
    found = closed.unionByName(failure_bursts(rows.where("last is null or start > last"))).where(F.col("failures") >= least)
    return found.select("fleet", "Client", *[F.col(c).cast("timestamp_ntz").alias(c) for c in ("burst_start", "burst_end")], "failures")


def run_latest_replies(spark: SparkSession, base_dir: str, out_path: str, checkpoint: str,
                       replies_path: str | None = None) -> DataFrame:
    """Run the latest-reply upsert over all monitoring replies available now; return the keyed table."""
    stream = landing_stream(spark, MONITOR_SCHEMA, replies_path or f"{base_dir}/monitor_replies.parquet")
    query = (latest_replies(stream).writeStream.outputMode("update").foreachBatch(upsert_writer(out_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_current(spark, out_path, ["resource_id", "endpoint"], LATEST_SCHEMA)
