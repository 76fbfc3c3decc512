"""Landing checks: quarantine of unusable replies, fetch completeness and ingest counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackhouse.sources import monitor
from rackhouse.sources.backup import xml_well_formed
from rackhouse.sources.landing import json_body, read_table


def _classify(df: DataFrame, table: str, id_col: str, target: list[str], ok_status: Column,
              parses: Column, replaceable: Column | None = None) -> DataFrame:
    """One row per distinct landed id that is unusable, with the first reason that applies.

    Only `replaceable` replies (by default all) can be superseded by a later one for the same target.
    """
    rows = df.select(F.col(id_col).alias("id"), *target, "fetched_at",
                     (F.col("status") == ok_status).alias("_status_ok"), parses.alias("_parses"),
                     (F.lit(True) if replaceable is None else replaceable).alias("_replaceable"))
    ids = rows.dropDuplicates(["id"])
    usable = ids.where(F.col("_status_ok") & F.col("_parses") & F.col("_replaceable"))
    w = Window.partitionBy(*[F.col(c) for c in target]).orderBy(F.col("fetched_at").desc(), F.col("id").desc())
    ranked = usable.withColumn("_rn", F.row_number().over(w))
    superseded = ranked.where(F.col("_rn") > 1).select("id", F.lit("superseded").alias("reason"))
    bad = ids.where(~(F.col("_status_ok") & F.col("_parses"))).select(
        "id", F.when(~F.col("_status_ok"), F.lit("status")).otherwise(F.lit("unparsable")).alias("reason"))
    return bad.unionByName(superseded).select(F.lit(table).alias("table"), "id", "reason")


def landing_validation(monitor_replies: DataFrame, asset_pages: DataFrame, backup_replies: DataFrame,
                       storage_replies: DataFrame) -> DataFrame:
    """Landed replies no job may use: `status` (wrong status), `unparsable` or `superseded` (a later usable one exists).

    Resource-list pages and backup replies are never superseded, since jobs use all of them.
    """
    m = _classify(monitor_replies, "monitor_replies", "reply_id", ["resource_id", "endpoint"],
                  F.lit(200), json_body("body").isNotNull(), F.col("endpoint") != "resources")
    a = _classify(asset_pages, "asset_pages", "page_id", ["endpoint", "view_name", "skip"], F.lit(200),
                  json_body("body").isNotNull())
    ok_backup = F.when(F.col("call") == "report", F.lit(201)).otherwise(F.lit(200))
    b = _classify(backup_replies, "backup_replies", "reply_id", ["fleet", "server", "call", "node_id"], ok_backup,
                  xml_well_formed(F.col("body")), F.lit(False))
    s = _classify(storage_replies, "storage_replies", "reply_id", ["request_url"], F.lit(200),
                  json_body("body").isNotNull())
    return reduce(DataFrame.unionByName, [m, a, b, s])


def resource_coverage(replies: DataFrame) -> DataFrame:
    """Listed resources lacking a usable properties or stats reply."""
    ids = monitor.resource_ids(replies).distinct()
    usable = (replies.where(F.col("endpoint").isin("properties", "stats") & (F.col("status") == 200))
                     .where(json_body("body").isNotNull())
                     .groupBy("resource_id")
                     .agg(F.max(F.col("endpoint") == "properties").alias("has_properties"),
                          F.max(F.col("endpoint") == "stats").alias("has_stats")))
    j = ids.join(usable, "resource_id", "left")
    out = j.select("resource_kind", "resource_id", F.coalesce("has_properties", F.lit(False)).alias("has_properties"),
                   F.coalesce("has_stats", F.lit(False)).alias("has_stats"))
    return out.where(~(F.col("has_properties") & F.col("has_stats")))


def _page_lists(monitor_replies: DataFrame, asset_pages: DataFrame, storage_replies: DataFrame) -> DataFrame:
    """(source, page_id, ok, records) per distinct landed page of the three paged sources."""
    def one(df: DataFrame, id_col: str, source: Column, list_path: Column) -> DataFrame:
        v = json_body("body")
        ok = (F.col("status") == 200) & v.isNotNull()
        rows = df.select(source.alias("source"), F.col(id_col).alias("page_id"), ok.alias("ok"),
                         F.when(ok, F.size(list_path)).cast("bigint").alias("records"))
        return rows.dropDuplicates(["source", "page_id"])

    v = json_body("body")
    m = one(monitor_replies.where(F.col("endpoint") == "resources"), "reply_id",
            F.concat(F.lit("resources:"), F.col("resource_kind")),
            F.try_variant_get(v, "$.resourceList", "array<variant>"))
    a = one(asset_pages.where(F.col("endpoint") == "data"), "page_id", F.concat(F.lit("data:"), F.col("view_name")),
            F.try_variant_get(v, "$.data", "array<variant>"))
    s = one(storage_replies, "reply_id", F.col("endpoint"),
            F.coalesce(F.try_variant_get(v, "$.results", "array<variant>"),
                       F.try_variant_get(v, "$.data", "array<variant>")))
    return m.unionByName(a).unionByName(s)


def ingest_counts(monitor_replies: DataFrame, asset_pages: DataFrame, storage_replies: DataFrame) -> DataFrame:
    """Records delivered by every usable landed page, per source."""
    pages = _page_lists(monitor_replies, asset_pages, storage_replies)
    return pages.where("ok").select("source", "page_id", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))


def page_counts_summary(monitor_replies: DataFrame, asset_pages: DataFrame, storage_replies: DataFrame) -> DataFrame:
    """Usable pages, failed pages and records per source."""
    pages = _page_lists(monitor_replies, asset_pages, storage_replies)
    return pages.groupBy("source").agg(
        F.count_if("ok").alias("pages"), F.count_if(~F.col("ok")).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.coalesce("records", F.lit(0)))), F.lit(0)).cast("bigint").alias("records"))


# ---- jobs over landed tables -------------------------------------------------------------

def landing_validation_job(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """The quarantine list, published as a side table at `quarantine_path` (by default in the warehouse)."""
    from rackhouse.plans.nightly import default_warehouse
    from rackhouse.sinks.publish import replace_table

    out = landing_validation(read_table(spark, base_dir, "monitor_replies"), read_table(spark, base_dir, "asset_pages"),
                             read_table(spark, base_dir, "backup_replies"), read_table(spark, base_dir, "storage_replies"))
    return replace_table(out, quarantine_path or f"{default_warehouse(spark)}/landing_quarantine")


def resource_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return resource_coverage(read_table(spark, base_dir, "monitor_replies"))


def _three(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "monitor_replies"), read_table(spark, base_dir, "asset_pages"),
            read_table(spark, base_dir, "storage_replies"))


def ingest_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_counts(*_three(spark, base_dir))


def page_counts_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_counts_summary(*_three(spark, base_dir))


# Reference statement (DuckDB dialect) over the landed tables, used by the tests.
INGEST_COUNTS_SQL = """
SELECT DISTINCT 'resources:' || resource_kind AS source, reply_id AS page_id,
       coalesce(json_array_length(json_extract(body, '$.resourceList')), 0)::BIGINT AS records
FROM monitor_replies WHERE endpoint = 'resources' AND status = 200 AND json_valid(body)
UNION ALL
SELECT DISTINCT 'data:' || view_name, page_id, coalesce(json_array_length(json_extract(body, '$.data')), 0)::BIGINT
FROM asset_pages WHERE endpoint = 'data' AND status = 200 AND json_valid(body)
UNION ALL
SELECT DISTINCT endpoint, reply_id,
       coalesce(json_array_length(json_extract(body, '$.results')), json_array_length(json_extract(body, '$.data')), 0)::BIGINT
FROM storage_replies WHERE status = 200 AND json_valid(body)
"""

PAGE_COUNTS_SUMMARY_SQL = """
WITH pages AS (
  SELECT DISTINCT 'resources:' || resource_kind AS source, reply_id AS id,
         coalesce(status = 200 AND json_valid(body), false) AS ok,
         coalesce(json_array_length(json_extract(body, '$.resourceList')), 0) AS n
  FROM monitor_replies WHERE endpoint = 'resources'
  UNION ALL
  SELECT DISTINCT 'data:' || view_name, page_id, coalesce(status = 200 AND json_valid(body), false),
         coalesce(json_array_length(json_extract(body, '$.data')), 0)
  FROM asset_pages WHERE endpoint = 'data'
  UNION ALL
  SELECT DISTINCT endpoint, reply_id, coalesce(status = 200 AND json_valid(body), false),
         coalesce(json_array_length(json_extract(body, '$.results')), json_array_length(json_extract(body, '$.data')), 0)
  FROM storage_replies)
SELECT source, count(*) FILTER (WHERE ok) AS pages, count(*) FILTER (WHERE NOT ok) AS failed,
       coalesce(sum(n) FILTER (WHERE ok), 0)::BIGINT AS records
FROM pages GROUP BY source
"""
