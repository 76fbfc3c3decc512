"""Asset-management views: published asset tables, lifecycle catalogue and reports on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.functions import (expiry_date, host_from_label, parse_mixed_timestamp, serialize_nested,
                                 short_hostname, short_version)
from rackhouse.operators.reshape import dedupe_columns, nan_to_null, q
from rackhouse.sources import assets as src
from rackhouse.sources.delimited import delimited_records
from rackhouse.sources.landing import read_table

DB_VIEW = "vw_db_inventory"
MIDDLEWARE_VIEW = "vw_middleware_inventory"
HARDWARE_VIEW = "vw_hardware_inventory"
APP_VIEW = "vw_app_inventory"


def view_records(pages: DataFrame, view: str) -> DataFrame:
    return src.asset_records(pages).where(F.col("view_name") == view)


def view_fields(pages: DataFrame, view: str, *paths: str) -> DataFrame:
    """Single fields of a view's records as text, by dotted key path; NULL where a record lacks one."""
    return view_records(pages, view).select(*[src.record_field(path.split(".")).alias(path) for path in paths])


def publishable(records: DataFrame, text_paths: tuple[str, ...] = ()) -> DataFrame:
    """Flattened records with every column scalar, case-duplicate names reduced and NaN as NULL."""
    flat = src.flatten_records(records, [], text_paths=text_paths)
    return nan_to_null(dedupe_columns(serialize_nested(flat)))


def database_assets(pages: DataFrame) -> DataFrame:
    """Database view records, flattened, with `DB_Version_Short` (major.minor) added."""
    flat = publishable(view_records(pages, DB_VIEW), ("DB_Version_Number", "Asset_ID", "DB_Type"))
    return flat.withColumn("DB_Version_Short", short_version(q("DB_Version_Number")))


def middleware_assets(pages: DataFrame) -> DataFrame:
    """Middleware view records, flattened, with `SS_Name` replaced by the short host it names."""
    flat = publishable(view_records(pages, MIDDLEWARE_VIEW), ("SS_Name",))
    return flat.withColumn("SS_Name", host_from_label(q("SS_Name")))


def hardware_lifecycle(pages: DataFrame) -> DataFrame:
    """Hardware view records, flattened, installation date parsed and assumed expiry added."""
    flat = publishable(view_records(pages, HARDWARE_VIEW), ("CS_Installation_Date",))
    installed = parse_mixed_timestamp(q("CS_Installation_Date"))
    return (flat.withColumn("CS_Installation_Date", installed)
                .withColumn("Assumed HW Expiration Date", expiry_date(q("CS_Installation_Date"))))


def application_assets(pages: DataFrame, view: str = APP_VIEW) -> DataFrame:
    """Any other view, flattened and published as it is."""
    return publishable(view_records(pages, view))


def short_versions(pages: DataFrame, sheets: DataFrame) -> DataFrame:
    """Major.minor of database versions (source db) and end-of-life catalogue versions (source eol)."""
    db = view_records(pages, DB_VIEW).select(
        F.lit("db").alias("source"), src.record_field(["Asset_ID"]).alias("id"),
        src.record_field(["DB_Version_Number"]).alias("version"))
    eol = end_of_life_catalog(sheets).select(F.lit("eol").alias("source"), F.lit(None).cast("string").alias("id"),
                                             q("Version").alias("version"))
    both = db.unionByName(eol)
    return both.withColumn("short", short_version(F.col("version")))


def install_expiry(pages: DataFrame) -> DataFrame:
    """Hardware installation dates in mixed formats, parsed, with the five-year expiry."""
    hw = view_records(pages, HARDWARE_VIEW).select(
        src.record_field(["Asset_ID"]).alias("Asset_ID"), src.record_field(["CS_Installation_Date"]).alias("raw"))
    installed = parse_mixed_timestamp(F.col("raw"))
    return hw.select("Asset_ID", "raw", installed.alias("installed"), expiry_date(installed).alias("expires"))


def middleware_hosts(pages: DataFrame) -> DataFrame:
    """The short host named at the end of each middleware product label."""
    mw = view_records(pages, MIDDLEWARE_VIEW).select(
        src.record_field(["Asset_ID"]).alias("Asset_ID"), src.record_field(["SS_Name"]).alias("label"))
    return mw.withColumn("host", host_from_label(F.col("label")))


def asset_key_profile(pages: DataFrame) -> DataFrame:
    """How many records of each view carry each flattened key path, and how many with a value."""
    paths = src.key_paths(src.asset_records(pages), ["view_name", "skip", "pos"])
    return (paths.groupBy("view_name", F.array_join("path", ".").alias("path"))
                 .agg(F.count(F.lit(1)).alias("records"),
                      F.count_if(~F.is_variant_null("leaf")).alias("non_null")))


def sheet_rows(sheets: DataFrame) -> DataFrame:
    """Rows of exported workbook sheets (one CSV text per sheet), all sheets aligned by column name."""
    return delimited_records(sheets, ["sheet_name"], None)


def end_of_life_catalog(sheets: DataFrame) -> DataFrame:
    """All end-of-support sheets as one table, with `Short_Version` (major.minor) added."""
    rows = sheet_rows(sheets)
    return rows.withColumn("Short_Version", short_version(q("Version")))


def eosl_exposure(db_assets: DataFrame, catalog: DataFrame, as_of: dt.date = dt.date(2026, 11, 30),
                  within_days: int = 180, sheet: str = "Database") -> DataFrame:
    """Database assets whose product version is past, or within `within_days` of, its end of support."""
    eol = (catalog.where(F.col("sheet_name") == sheet)
                  .select(q("Product").alias("_product"), q("Short_Version").alias("_short"),
                          F.try_to_date(q("End of Support"), "yyyy-MM-dd").alias("end_of_support")))
    db = db_assets.select("Asset_ID", "DB_Type", "DB_Version_Short")
    j = db.join(eol, (db["DB_Type"] == eol["_product"]) & (db["DB_Version_Short"] == eol["_short"]))
    limit = F.date_add(F.lit(as_of), within_days)
    return (j.where(F.col("end_of_support") < limit)
             .select("Asset_ID", "DB_Type", "DB_Version_Short", "end_of_support",
                     F.datediff("end_of_support", F.lit(as_of)).cast("int").alias("days_left")))


def asset_hosts(pages: DataFrame) -> DataFrame:
    """Distinct short host names of database and middleware assets (NULL and empty left out)."""
    db = view_records(pages, DB_VIEW).select(short_hostname(src.record_field(["Host", "Name"])).alias("host"))
    mw = middleware_hosts(pages).select("host")
    return db.unionByName(mw).where(F.col("host").isNotNull() & (F.col("host") != "")).distinct()


def asset_backup_coverage(hosts: DataFrame, jobs: DataFrame) -> DataFrame:
    """For every asset host: backup jobs of its client name in the last day, failures, last start."""
    from rackhouse.plans.backup import job_time
    per_client = (jobs.withColumn("host", short_hostname(q("Client")))
                      .groupBy("host").agg(F.count(F.lit(1)).alias("jobs"),
                                           F.count_if(F.col("Status") == "Failed").alias("failed"),
                                           F.max(job_time("Start Time")).cast("timestamp").alias("last_start")))
    j = hosts.join(per_client, "host", "left")
    return j.select("host", F.coalesce("jobs", F.lit(0)).alias("jobs"), F.coalesce("failed", F.lit(0)).alias("failed"),
                    "last_start")


# ---- jobs over landed tables -------------------------------------------------------------

def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "asset_pages")


def _sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lifecycle_sheets")


def asset_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.asset_records(_pages(spark, base_dir)).drop("record")


def view_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.view_catalog(_pages(spark, base_dir))


def database_assets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return database_assets(_pages(spark, base_dir))


def middleware_assets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return middleware_assets(_pages(spark, base_dir))


def hardware_lifecycle_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hardware_lifecycle(_pages(spark, base_dir))


def application_assets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return application_assets(_pages(spark, base_dir))


def serialize_nested_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened database records with list and object fields turned into JSON text."""
    return serialize_nested(src.flatten_records(view_records(_pages(spark, base_dir), DB_VIEW), ["record_id"]))


def dedupe_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened application records with case-duplicate column names reduced to the first."""
    return dedupe_columns(serialize_nested(src.flatten_records(view_records(_pages(spark, base_dir), APP_VIEW))))


def short_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return short_versions(_pages(spark, base_dir), _sheets(spark, base_dir))


def install_expiry_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return install_expiry(_pages(spark, base_dir))


def middleware_hosts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return middleware_hosts(_pages(spark, base_dir))


def asset_key_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return asset_key_profile(_pages(spark, base_dir))


def end_of_life_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return end_of_life_catalog(_sheets(spark, base_dir))


def eosl_exposure_job(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2026, 11, 30)) -> DataFrame:
    return eosl_exposure(database_assets(_pages(spark, base_dir)), end_of_life_catalog(_sheets(spark, base_dir)), as_of)


def asset_backup_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from rackhouse.plans.backup import backup_jobs_job
    return asset_backup_coverage(asset_hosts(_pages(spark, base_dir)), backup_jobs_job(spark, base_dir))


# Reference statements (DuckDB dialect) over the landed tables, used by the tests.
VIEW_CATALOG_SQL = """
WITH latest AS (
  SELECT body FROM asset_pages
  WHERE endpoint = 'views' AND status = 200 AND json_valid(body)
  ORDER BY fetched_at DESC, page_id DESC LIMIT 1)
SELECT json_extract_string(item, '$.viewName') AS view_name
FROM latest, unnest(json_extract(body, '$.data[*]')) AS t(item)
"""

MIDDLEWARE_HOSTS_SQL = """
WITH pages AS (
  SELECT body, row_number() OVER (PARTITION BY view_name, skip ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM asset_pages
  WHERE endpoint = 'data' AND status = 200 AND json_valid(body) AND view_name = 'vw_middleware_inventory'),
recs AS (
  SELECT json_extract_string(r, '$.Asset_ID') AS Asset_ID, json_extract_string(r, '$.SS_Name') AS label
  FROM pages, unnest(json_extract(body, '$.data[*]')) AS t(r) WHERE rn = 1)
SELECT Asset_ID, label,
       split_part(string_split(label, ' ')[-1], '.', 1) AS host
FROM recs
"""

ASSET_RECORDS_SQL = """
WITH pages AS (
  SELECT view_name, skip, json_extract(body, '$.data[*]') AS items,
         row_number() OVER (PARTITION BY view_name, skip ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM asset_pages WHERE endpoint = 'data' AND status = 200 AND json_valid(body)),
recs AS (
  SELECT view_name, skip, unnest(items) AS r, generate_subscripts(items, 1) AS i FROM pages WHERE rn = 1)
SELECT view_name, skip, (i - 1)::INTEGER AS pos,
       coalesce(json_extract_string(r, '$.Asset_ID'), json_extract_string(r, '$.App_ID')) AS record_id
FROM recs
"""
