"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each statement runs over the landed tables registered as views under their table names; the
statements themselves live beside the jobs they describe.
"""

from rackhouse.plans.assets import ASSET_RECORDS_SQL, MIDDLEWARE_HOSTS_SQL, VIEW_CATALOG_SQL
from rackhouse.plans.inventory import RESOURCE_IDS_SQL
from rackhouse.plans.landing import INGEST_COUNTS_SQL, PAGE_COUNTS_SUMMARY_SQL
from rackhouse.plans.storage import DUPLICATE_MASTER_KEYS_SQL, NAN_TO_NULL_SQL, STORAGE_GROUPS_SQL

ORACLE_SQL = {
    "nan_to_null": NAN_TO_NULL_SQL,
    "duplicate_master_keys": DUPLICATE_MASTER_KEYS_SQL,
    "view_catalog": VIEW_CATALOG_SQL,
    "middleware_hosts": MIDDLEWARE_HOSTS_SQL,
    "resource_ids": RESOURCE_IDS_SQL,
    "storage_groups": STORAGE_GROUPS_SQL,
    "ingest_counts": INGEST_COUNTS_SQL,
    "page_counts_summary": PAGE_COUNTS_SUMMARY_SQL,
    "asset_records": ASSET_RECORDS_SQL,
}


# Job functions the statements describe, by the same names.
def jobs():
    from rackhouse.plans import assets, inventory, landing, storage
    return {
        "nan_to_null": storage.nan_to_null_job,
        "duplicate_master_keys": storage.duplicate_master_keys_job,
        "view_catalog": assets.view_catalog_job,
        "middleware_hosts": assets.middleware_hosts_job,
        "resource_ids": inventory.resource_ids_job,
        "storage_groups": storage.storage_groups_job,
        "ingest_counts": landing.ingest_counts_job,
        "page_counts_summary": landing.page_counts_summary_job,
        "asset_records": assets.asset_records_job,
    }
