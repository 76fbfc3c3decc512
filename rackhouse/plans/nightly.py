"""The nightly run: every publishing job, each replacing its table whole, with row counts.

Jobs run one after another. A failing job raises at once; because a table only switches to a new
snapshot after that snapshot is completely written, the failed job's previous table stays in
place, and a re-run after a stop produces the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rackhouse.operators import search
from rackhouse.plans import assets, backup, estate, inventory, storage
from rackhouse.session import checkpoint_dir
from rackhouse.sinks.publish import new_run_id, read_published, replace_table, sql_over_tables
from rackhouse.sources.landing import read_table


def default_warehouse(spark: SparkSession) -> str:
    """Published tables go under the session's shared checkpoint folder unless a warehouse is given."""
    return checkpoint_dir(spark).rstrip("/") + "/rackhouse-warehouse"


def storage_analysis_load(spark: SparkSession, sheet: DataFrame, warehouse: str | None = None) -> DataFrame:
    """Publish a hand-kept sheet unchanged, with case-duplicate names reduced and NaN as NULL."""
    path = f"{warehouse or default_warehouse(spark)}/storage_analysis_load"
    return replace_table(storage.sheet_table(sheet), path)


def publishing_jobs(spark: SparkSession, base_dir: str,
                    as_of: dt.datetime = backup.RUN_START) -> list[tuple[str, Callable[[], DataFrame], str | None]]:
    """(table, plan builder, lookup key) for every table of the nightly run.

    The backup jobs of both fleets come from one checkpointed computation, so report lines are
    parsed once per run rather than once per fleet.
    """
    staged: dict[str, DataFrame] = {}

    def jobs_of(fleet: str) -> DataFrame:
        if "jobs" not in staged:
            checkpoint_dir(spark)
            staged["jobs"] = backup.backup_jobs_job(spark, base_dir, None, as_of).checkpoint()
        return staged["jobs"].where(staged["jobs"]["fleet"] == fleet)

    return [
        ("vm_inventory", lambda: inventory.vm_inventory_job(spark, base_dir), None),
        ("host_inventory", lambda: inventory.host_inventory_job(spark, base_dir), "SD_Name"),
        ("database_assets", lambda: assets.database_assets_job(spark, base_dir), None),
        ("middleware_assets", lambda: assets.middleware_assets_job(spark, base_dir), None),
        ("hardware_lifecycle", lambda: assets.hardware_lifecycle_job(spark, base_dir), None),
        ("application_assets", lambda: assets.application_assets_job(spark, base_dir), None),
        ("backup_jobs_image", lambda: jobs_of("image"), None),
        ("backup_jobs_agent", lambda: jobs_of("agent"), None),
        ("nas_report", lambda: storage.nas_report_job(spark, base_dir), None),
        ("san_report", lambda: storage.san_report_job(spark, base_dir), "SystemDisplayName"),
        ("backup_clients", lambda: backup.backup_clients_job(spark, base_dir), None),
        ("end_of_life_catalog", lambda: assets.end_of_life_catalog_job(spark, base_dir), None),
        ("storage_analysis_load", lambda: storage.sheet_table(read_table(spark, base_dir, "nas_master")), None),
    ]


def nightly_inventory_run(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                          as_of: dt.datetime = backup.RUN_START) -> DataFrame:
    """Run every publishing job, replacing each table; return (table, rows) per published table."""
    root = warehouse or default_warehouse(spark)
    run = new_run_id()
    counts = []
    for table, build, key in publishing_jobs(spark, base_dir, as_of):
        published = replace_table(build(), f"{root}/{table}", lookup_key=key, run_id=run)
        counts.append((table, published.count()))
    return spark.createDataFrame(counts, "table string, rows bigint")


def published_search(spark: SparkSession, names: DataFrame, warehouse: str, tables: list[str]) -> DataFrame:
    """Every text column of the published tables that mentions one of `names`, and in how many rows.

    The index is published beside the tables, its postings sorted by word, so that later searches with
    `search.mentions` read a few files of it and none of the tables.
    """
    cells = replace_table(search.text_cells({t: read_published(spark, f"{warehouse}/{t}") for t in tables}),
                          f"{warehouse}/search_cells", lookup_key="cell")
    postings = replace_table(search.word_postings(cells), f"{warehouse}/search_postings", lookup_key="word")
    return search.mentions(names, cells, postings)


# ---- jobs over landed tables -------------------------------------------------------------

def nightly_inventory_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return nightly_inventory_run(spark, base_dir)


def published_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the nightly tables and find every known server name in them."""
    root = f"{default_warehouse(spark)}/search/{new_run_id()}"
    tables = [row["table"] for row in nightly_inventory_run(spark, base_dir, root).collect()]
    return published_search(spark, estate.server_reconciliation_job(spark, base_dir).select("name"), root, tables)


def storage_analysis_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return storage_analysis_load(spark, read_table(spark, base_dir, "nas_master"))


def replace_inferred_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the database asset table with its inferred columns and read it back."""
    path = f"{default_warehouse(spark)}/database_assets"
    published = replace_table(assets.database_assets_job(spark, base_dir), path)
    return published.select("Asset_ID", "DB_Version_Number", "DB_Version_Short")


# A parameterised statement over published tables: VMs per power state above a CPU threshold, and
# database assets per product.
INVENTORY_SUMMARY_SQL = """
SELECT 'vm' AS kind, `Power State` AS label, count(*) AS n
FROM vm_inventory WHERE coalesce(`CPU Usage`, 0) >= :min_cpu GROUP BY `Power State`
UNION ALL
SELECT 'database', DB_Type, count(*) FROM database_assets GROUP BY DB_Type
"""


def sql_over_tables_job(spark: SparkSession, base_dir: str, statement: str = INVENTORY_SUMMARY_SQL,
                        args: dict | None = None) -> DataFrame:
    """Publish the VM and database tables and run the statement over what was published."""
    root = default_warehouse(spark)
    jobs = {"vm_inventory": inventory.vm_inventory_job, "database_assets": assets.database_assets_job}
    for name, job in jobs.items():
        replace_table(job(spark, base_dir), f"{root}/{name}")
    return sql_over_tables(spark, {name: f"{root}/{name}" for name in jobs}, statement, args or {"min_cpu": 0})


def job_status_hourly_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly job counts computed as a stream over the landed report lines (fresh checkpoint per call)."""
    from rackhouse.streaming.jobs import run_hourly_job_status
    root = f"{default_warehouse(spark)}/streams/{new_run_id()}"
    return run_hourly_job_status(spark, base_dir, f"{root}/job_status_hourly", f"{root}/checkpoint")


def failure_bursts_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients whose jobs kept failing in quick succession, found as a stream (fresh checkpoint per call)."""
    from rackhouse.streaming.jobs import run_failure_bursts
    root = f"{default_warehouse(spark)}/streams/{new_run_id()}"
    return run_failure_bursts(spark, base_dir, f"{root}/failure_bursts", f"{root}/checkpoint")


def monitor_latest_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest usable reply per resource and endpoint, upserted from a stream of monitoring replies."""
    from rackhouse.streaming.jobs import run_latest_replies
    root = f"{default_warehouse(spark)}/streams/{new_run_id()}"
    return run_latest_replies(spark, base_dir, f"{root}/monitor_latest", f"{root}/checkpoint")


__all__ = ["nightly_inventory_run", "storage_analysis_load", "read_published"]
