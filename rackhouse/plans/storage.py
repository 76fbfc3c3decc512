"""NAS and SAN capacity: share report, SAN reconciliation and the reports built on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse import settings
from rackhouse.functions import round_half_even, unit_to_tb, whitespace_tokens
from rackhouse.operators.joins import lookup_coalesce, lookup_left, reconcile_outer
from rackhouse.operators.keys import EXCEPTIONS, minimal_keys, sharing_entries
from rackhouse.operators.reshape import dedupe_columns, explode_tokens, nan_to_null, q
from rackhouse.sources import storage as src
from rackhouse.sources.delimited import SPREADSHEET_NULL_TOKENS, delimited_records
from rackhouse.sources.landing import read_table

TIB = 1024.0 ** 4

# Hand-kept sheet columns and the names the reports use for them.
NAS_MASTER_NAMES = [("path", "Path"), ("app_id", "APP-ID"), ("frame_name", "Frame Name"), ("owner", "Owner")]
SAN_MASTER_NAMES = [("storage_group_name", "StorageGroupName"), ("server_name", "ServerName"),
                    ("system_display_name", "SystemDisplayName"), ("app_id", "APP -ID"),
                    ("application_name", "Application Name"), ("total_size_tb", "TotalSize(TB)"),
                    ("used_tb", "Used(TB)")]
SAN_KEYS = ["StorageGroupName", "Total Size (TB)", "Used (TB)", "ServerName", "SystemDisplayName", "APP -ID",
            "Application Name"]


def nas_share_rows(lines: DataFrame) -> DataFrame:
    """Share lines of every export file, aligned by header name; spreadsheet null tokens become NULL."""
    return delimited_records(lines, ["file_id"], settings.NAS_EXPORT_COLUMNS, null_tokens=SPREADSHEET_NULL_TOKENS,
                             keep=["file_name"])


def nas_report(shares: DataFrame, master: DataFrame) -> DataFrame:
    """One row per share, application id and client, with sizes in TiB and the master's frame.

    The share's own application ids win; the master fills them where the share has none. A share
    listing 2 ids and 3 clients gives 6 rows, each repeating the share's sizes, so sums over this
    table overcount shares (totals per application use distinct shares instead).
    """
    s = shares.select(
        "Path", unit_to_tb(q("Allocated Size"), q("Allocated Unit")).alias("Allocated"),
        unit_to_tb(q("Used Size"), q("Used Unit")).alias("Used"),
        q("APP-IDs from Share Descriptions").alias("APP-ID"), "Clients", "Cluster")
    m = master.select([F.col(a).alias(b) for a, b in NAS_MASTER_NAMES]).select("Path", "APP-ID", "Frame Name")
    merged = lookup_coalesce(s, m, ["Path"], ["APP-ID"])
    merged = merged.select("Path", "Allocated", "Used", "Clients", "Cluster", "Frame Name", "APP-ID")
    return explode_tokens(explode_tokens(merged, "APP-ID"), "Clients")


def share_tokens(shares: DataFrame) -> DataFrame:
    """One row per share row and (application id, client) token pair, as listed in its own cells."""
    rows = shares.select("file_id", "Path",
                         F.explode_outer(whitespace_tokens(q("APP-IDs from Share Descriptions"))).alias("app_id"),
                         "Clients")
    return rows.select("file_id", "Path", "app_id", F.explode_outer(whitespace_tokens(F.col("Clients"))).alias("client"))


def unmatched_shares(shares: DataFrame, master: DataFrame) -> DataFrame:
    """Distinct share paths with no master row of exactly that path, with the number of files listing them."""
    per_path = shares.groupBy("Path").agg(F.count_distinct("file_id").alias("files"))
    keys = master.select(F.col("path").alias("_path")).distinct()
    return per_path.join(keys, per_path["Path"].eqNullSafe(keys["_path"]), "left_anti")


def san_master_named(master: DataFrame) -> DataFrame:
    return master.select([F.col(a).alias(b) for a, b in SAN_MASTER_NAMES])


def san_sides(groups: DataFrame, hosts: DataFrame, master: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Storage groups and hosts, each in TiB and enriched from the master (without its size columns)."""
    m = nan_to_null(san_master_named(master)).drop("TotalSize(TB)", "Used(TB)")
    g = groups.select(F.col("name").alias("StorageGroupName"),
                      round_half_even(F.col("total_size") / F.lit(TIB), 2).alias("Total Size (TB)"),
                      round_half_even(F.col("allocated_size") / F.lit(TIB), 2).alias("Used (TB)"))
    h = hosts.select(F.col("name").alias("ServerName"),
                     round_half_even(F.col("san_capacity_bytes") / F.lit(TIB), 2).alias("Total Size (TB)"),
                     round_half_even(F.col("used_san_capacity_bytes") / F.lit(TIB), 2).alias("Used (TB)"))
    g = lookup_left(g, m, ["StorageGroupName"])
    h = lookup_left(h, m, ["ServerName"])
    return g.select(*SAN_KEYS), h.select(*SAN_KEYS)


def san_report(groups: DataFrame, hosts: DataFrame, master: DataFrame, indicator: str | None = None) -> DataFrame:
    """Storage groups and storage hosts reconciled on all seven columns (full outer, NULLs match)."""
    g, h = san_sides(groups, hosts, master)
    return reconcile_outer(nan_to_null(g), nan_to_null(h), SAN_KEYS, indicator=indicator)


def san_match_outcomes(report: DataFrame, indicator: str = "_merge") -> DataFrame:
    names = {"both": "both", "left_only": "groups_only", "right_only": "hosts_only"}
    outcome = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])[F.col(indicator)]
    return report.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))


def app_storage_footprint(nas: DataFrame, san: DataFrame) -> DataFrame:
    """NAS and SAN capacity per application id, each share or group counted once."""
    n = (nas.where(q("APP-ID").isNotNull()).select(q("APP-ID").alias("app_id"), "Path", "Allocated").distinct()
            .groupBy("app_id").agg(F.count_distinct("Path").alias("nas_shares"), F.sum("Allocated").alias("nas_tb")))
    s = (san.where(q("APP -ID").isNotNull() & F.col("StorageGroupName").isNotNull())
            .select(q("APP -ID").alias("app_id"), "StorageGroupName", q("Total Size (TB)").alias("size")).distinct()
            .groupBy("app_id").agg(F.count_distinct("StorageGroupName").alias("san_groups"),
                                   F.sum("size").alias("san_tb")))
    j = n.join(s, "app_id", "full")
    zero = F.lit(0)
    return j.select("app_id", F.coalesce("nas_shares", zero).cast("bigint").alias("nas_shares"),
                    F.coalesce("nas_tb", F.lit(0.0)).alias("nas_tb"),
                    F.coalesce("san_groups", zero).cast("bigint").alias("san_groups"),
                    F.coalesce("san_tb", F.lit(0.0)).alias("san_tb"))


def duplicate_keys(sheet: DataFrame, sheet_name: str, key_columns: list[str]) -> DataFrame:
    """Key values that occur in two or more rows of a master sheet (NULL counts as one value)."""
    parts = [sheet.groupBy(F.col(k).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("copies"))
                  .where(F.col("copies") >= 2)
                  .select(F.lit(sheet_name).alias("sheet"), F.lit(k).alias("key_column"), "key_value", "copies")
             for k in key_columns]
    return reduce(DataFrame.unionByName, parts)


def contradicted_entries(sheet: DataFrame, reported: DataFrame, issue: str) -> DataFrame:
    """Sheet entries (name, sheet_value) that storage systems do not report, or report with other values only.

    `reported` has a row (name, value) for each thing and value found. Entries without a name are left out, and
    a value is only contradicted if the sheet has one and any was found.
    """
    found = reported.groupBy("name").agg(F.array_sort(F.collect_set("value")).alias("values"))
    entries = sheet.where("name is not null").distinct().join(found, "name", "left")
    other = (F.size("values") > 0) & ~F.array_contains("values", F.col("sheet_value"))
    issues = entries.withColumn("issue", F.when(F.col("values").isNull(), "unreported").when(other, issue)).where("issue is not null")
    known = F.col("issue") == issue
    return issues.select("name", "issue", F.when(known, F.col("sheet_value")).alias("sheet_value"),
                         F.when(known, F.array_join("values", " ")).alias("actual")).distinct()


def master_sheet_audit(nas_master: DataFrame, shares: DataFrame, san_master: DataFrame, groups: DataFrame) -> DataFrame:
    """Entries of the hand-kept sheets whose share or group is gone, or belongs to another application or array."""
    ids = shares.select(F.col("Path").alias("name"), F.explode_outer(whitespace_tokens(q("APP-IDs from Share Descriptions"))).alias("value"))
    nas = contradicted_entries(nas_master.select(F.col("path").alias("name"), F.col("app_id").alias("sheet_value")), ids, "application")
    san = contradicted_entries(san_master.select(F.col("storage_group_name").alias("name"), F.col("system_display_name").alias("sheet_value")),
                               groups.select("name", F.col("array").alias("value")), "array")
    return nas.select(F.lit("nas_master").alias("sheet"), "*").union(san.select(F.lit("san_master").alias("sheet"), "*"))


def column_width(df: DataFrame, table: str, column: str, floor: int = 255) -> DataFrame:
    """Width to declare for a text column: its longest value without trailing spaces, at least `floor`."""
    longest = F.max(F.char_length(F.rtrim(q(column))))
    return df.agg(F.greatest(F.lit(floor), longest).cast("bigint").alias("width")).select(
        F.lit(table).alias("table"), F.lit(column).alias("column"), "width")


def sheet_table(sheet: DataFrame) -> DataFrame:
    """A hand-kept sheet as publishable: case-duplicate column names reduced to the first, NaN as NULL."""
    return nan_to_null(dedupe_columns(sheet))


# ---- jobs over landed tables -------------------------------------------------------------

def _shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return nas_share_rows(read_table(spark, base_dir, "nas_export_lines"))


def _san(spark: SparkSession, base_dir: str, indicator: str | None = None) -> DataFrame:
    replies = read_table(spark, base_dir, "storage_replies")
    return san_report(src.storage_groups(replies), src.storage_hosts(replies), read_table(spark, base_dir, "san_master"),
                      indicator)


def nas_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return nas_report(_shares(spark, base_dir), read_table(spark, base_dir, "nas_master"))


def share_tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return share_tokens(_shares(spark, base_dir))


def unmatched_shares_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unmatched_shares(_shares(spark, base_dir), read_table(spark, base_dir, "nas_master"))


def storage_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.storage_groups(read_table(spark, base_dir, "storage_replies"))


def storage_group_page_chain_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.page_chain(read_table(spark, base_dir, "storage_replies"))


def san_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _san(spark, base_dir)


def san_match_outcomes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return san_match_outcomes(_san(spark, base_dir, "_merge"))


def app_storage_footprint_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return app_storage_footprint(nas_report_job(spark, base_dir), _san(spark, base_dir))


def duplicate_master_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    nas = duplicate_keys(read_table(spark, base_dir, "nas_master"), "nas_master", ["path"])
    san = duplicate_keys(read_table(spark, base_dir, "san_master"), "san_master",
                         ["storage_group_name", "server_name"])
    return nas.unionByName(san)


def master_sheet_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return master_sheet_audit(read_table(spark, base_dir, "nas_master"), _shares(spark, base_dir), read_table(spark, base_dir, "san_master"),
                              src.storage_groups(read_table(spark, base_dir, "storage_replies")))


def master_key_discovery_job(spark: SparkSession, base_dir: str, exceptions: float = EXCEPTIONS, shared_path: str | None = None) -> DataFrame:
    """The smallest sets of text columns that identify an entry of the hand-kept sheets.

    Entries that share their values in a key with others are published as a side table at `shared_path` (by
    default in the warehouse), so that they can be corrected.
    """
    from rackhouse.plans.nightly import default_warehouse
    from rackhouse.sinks.publish import replace_table

    found, shared = [], [spark.createDataFrame([], "sheet string, columns string, entry map<string,string>")]
    for sheet in ("nas_master", "san_master"):
        rows = read_table(spark, base_dir, sheet)
        text = [f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"]
        entries = rows.select(*map(q, text)).distinct()
        for key, total, repeated in minimal_keys(entries, text, exceptions):
            found.append((sheet, ",".join(key), total, repeated))
            entry = F.create_map(*[c for name in text for c in (F.lit(name), q(name))])
            shared.append(sharing_entries(entries, key).select(F.lit(sheet), F.lit(",".join(key)), entry))
    replace_table(reduce(DataFrame.union, shared), shared_path or f"{default_warehouse(spark)}/master_key_exceptions")
    return spark.createDataFrame(found, "sheet string, columns string, entries bigint, exceptions bigint")


def nan_to_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return nan_to_null(read_table(spark, base_dir, "san_master"))


def column_width_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from rackhouse.plans.inventory import host_inventory
    hosts = host_inventory(read_table(spark, base_dir, "monitor_replies"))
    return column_width(hosts, "host_inventory", "SD_Name").unionByName(
        column_width(_san(spark, base_dir), "san_report", "SystemDisplayName"))


# Reference statements (DuckDB dialect) over the landed tables, used by the tests.
NAN_TO_NULL_SQL = """
SELECT storage_group_name, server_name, system_display_name, app_id, application_name,
       CASE WHEN isnan(total_size_tb) THEN NULL ELSE total_size_tb END AS total_size_tb,
       CASE WHEN isnan(used_tb) THEN NULL ELSE used_tb END AS used_tb
FROM san_master
"""

DUPLICATE_MASTER_KEYS_SQL = """
SELECT 'nas_master' AS sheet, 'path' AS key_column, path AS key_value, count(*) AS copies
FROM nas_master GROUP BY path HAVING count(*) >= 2
UNION ALL
SELECT 'san_master', 'storage_group_name', storage_group_name, count(*)
FROM san_master GROUP BY storage_group_name HAVING count(*) >= 2
UNION ALL
SELECT 'san_master', 'server_name', server_name, count(*)
FROM san_master GROUP BY server_name HAVING count(*) >= 2
"""

STORAGE_GROUPS_SQL = """
WITH pages AS (
  SELECT tenant, body, row_number() OVER (PARTITION BY request_url ORDER BY fetched_at DESC, reply_id DESC) AS rn
  FROM storage_replies WHERE endpoint = 'storage_groups' AND status = 200 AND json_valid(body))
SELECT tenant, json_extract_string(g, '$.id') AS id, json_extract_string(g, '$.name') AS name,
       json_extract_string(g, '$.array') AS "array",
       CAST(json_extract(g, '$.total_size') AS BIGINT) AS total_size,
       CAST(json_extract(g, '$.allocated_size') AS BIGINT) AS allocated_size
FROM pages, unnest(json_extract(body, '$.results[*]')) AS t(g) WHERE rn = 1
"""
