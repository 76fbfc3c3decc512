"""Views across all inventory sources: what each application uses, what must move together, what an
outage would touch, and which systems know each server.

Application ids compare exactly; NULL and blank are no id. Cells that list several ids separate them
by white space.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackhouse.functions import short_hostname
from rackhouse.functions.text import host_from_label, whitespace_tokens
from rackhouse.operators.components import connected_components
from rackhouse.operators.partition import Partition
from rackhouse.operators.reshape import q
from rackhouse.operators.similar import one_error_apart
from rackhouse.plans import assets, backup, inventory, storage
from rackhouse.session import checkpoint_dir
from rackhouse.sources.landing import read_table
from rackhouse.sources.storage import storage_hosts

MOST_IN_WAVE = 50  # applications that can be migrated at once


def is_id(c: Column) -> Column:
    """Whether a cell holds an application id: some character that is not white space."""
    return F.coalesce(c.rlike(r"(?U)\S"), F.lit(False))


def application_estate(vms: DataFrame, databases: DataFrame, middleware: DataFrame, footprint: DataFrame,
                       applications: DataFrame) -> DataFrame:
    """One row per application id: its VMs and their memory, databases, middleware and storage.

    A VM that lists two ids counts fully for both. Every source is reduced to one row per id before
    they are combined, so ids used by very many VMs meet as single rows.
    """
    named = vms.select("Memory", F.explode(F.array_distinct(whitespace_tokens(q("App ID")))).alias("app_id"))
    parts = [
        named.groupBy("app_id").agg(F.count("*").alias("vms"), F.sum("Memory").alias("vm_memory_gb")),
        databases.groupBy(q("App_ID").alias("app_id")).agg(F.count_distinct("Asset_ID").alias("databases")),
        middleware.groupBy(q("App_ID").alias("app_id")).agg(F.count_distinct("Asset_ID").alias("middleware")),
        footprint.select("app_id", "nas_tb", "san_tb"),
        applications.groupBy(q("App_ID").alias("app_id")).agg(F.min("App_Name").alias("app_name"), F.lit(True).alias("registered")),
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where(is_id(F.col("app_id")))
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("vms", "databases", "middleware")]
    sums = {c: F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("vm_memory_gb", "nas_tb", "san_tb")}
    return every.groupBy("app_id").agg(
        F.min("app_name").alias("app_name"), F.coalesce(F.bool_or("registered"), F.lit(False)).alias("registered"),
        counts[0], sums["vm_memory_gb"], counts[1], counts[2], sums["nas_tb"], sums["san_tb"])


def application_move_groups(vms: DataFrame, nas: DataFrame, san: DataFrame) -> DataFrame:
    """Applications that share a VM, NAS share or storage group, directly or through others.

    Each id on a shared thing is linked to the smallest id there, not to every other one, which gives
    the same groups with one link per id. An id that shares nothing is a group of its own.
    """
    ids = F.array_distinct(whitespace_tokens(q("App ID")))
    on_vms = vms.select(F.explode(ids).alias("a"), F.array_min(ids).alias("b"))

    def shared(rows: DataFrame, thing: str, app: str) -> DataFrame:
        uses = rows.select(q(thing).alias("thing"), q(app).alias("a")).where(is_id(F.col("a"))).distinct()
        first = uses.where("thing is not null").groupBy("thing").agg(F.min("a").alias("b"))
        return uses.join(first.hint("merge"), "thing", "left").select("a", F.coalesce("b", "a").alias("b"))

    links = on_vms.union(shared(nas, "Path", "APP-ID")).union(shared(san, "StorageGroupName", "APP -ID"))
    groups = connected_components(links).select(F.col("node").alias("app_id"), F.col("component").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes.hint("merge"), "group_id").select("app_id", "group_id", "group_size")


def ids_together(vms: DataFrame, nas: DataFrame, san: DataFrame) -> DataFrame:
    """(ids, items): application ids that occur together, and on how many VMs, shares and storage groups."""
    on_vms = vms.select(F.array_sort(F.array_distinct(whitespace_tokens(q("App ID")))).alias("ids"))

    def on(rows: DataFrame, thing: str, app: str) -> DataFrame:
        used = rows.where(is_id(q(app)) & q(thing).isNotNull())
        return used.groupBy(q(thing)).agg(F.array_sort(F.collect_set(q(app))).alias("ids")).select("ids")

    every = on_vms.union(on(nas, "Path", "APP-ID")).union(on(san, "StorageGroupName", "APP -ID"))
    return every.where(F.size("ids") > 1).groupBy("ids").agg(F.count("*").alias("items"))


def migration_waves(groups: DataFrame, together: DataFrame, most: int = MOST_IN_WAVE) -> DataFrame:
    """Split the groups of `application_move_groups` into waves of at most `most` ids that share little.

    `shared` adds up the items an id shares with each other id, `shared_cut` is the part due to ids of other
    waves. No two waves of a group fit into one, and moving a single id to a wave with room never lowers what
    is cut. A group that fits into a wave is one.

    A task splits one group at a time and holds its ids and the different sets of ids that occur together. That
    grows with the number of applications, not with VMs, shares or storage groups, which are counted before.
    """
    checkpoint_dir(groups.sparkSession)
    uses = together.select(F.xxhash64("ids").alias("set"), "items", F.size("ids").alias("k"), F.explode("ids").alias("app_id"))
    large = groups.where(F.col("group_size") > most).select("app_id", "group_id")

    def split(table: pa.Table) -> pa.Table:
        names, member = np.unique(table.column("app_id").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        _, first, number = np.unique(table.column("set").to_numpy(), return_index=True, return_inverse=True)
        order = np.argsort(number, kind="stable")
        sets = np.split(member[order], np.cumsum(np.bincount(number))[:-1])
        part = Partition(len(names), sets, table.column("items").to_numpy()[first], most).part
        _, smallest, wave = np.unique(part, return_index=True, return_inverse=True)
        return pa.table({"app_id": pa.array(names.tolist(), pa.string()), "wave_id": pa.array(names[smallest[wave]].tolist(), pa.string())})

    waves = uses.join(large, "app_id").groupBy("group_id").applyInArrow(split, "app_id string, wave_id string")
    placed = groups.join(waves, "app_id", "left").select("app_id", "group_id", F.coalesce("wave_id", "group_id").alias("wave_id")).checkpoint()
    in_wave = F.count("*").over(Window.partitionBy("set", "wave_id"))
    cuts = (uses.join(placed, "app_id").withColumn("near", in_wave).groupBy("app_id")
            .agg(F.sum(F.col("items") * (F.col("k") - 1)).alias("shared"), F.sum(F.col("items") * (F.col("k") - F.col("near"))).alias("shared_cut")))
    sizes = placed.groupBy("wave_id").agg(F.count("*").alias("wave_size"))
    return (placed.join(sizes, "wave_id").join(cuts, "app_id", "left")
            .select("app_id", "group_id", "wave_id", "wave_size", F.coalesce("shared", F.lit(0)).alias("shared"),
                    F.coalesce("shared_cut", F.lit(0)).alias("shared_cut")))


def outage_impact(vms: DataFrame, nas: DataFrame, san: DataFrame) -> DataFrame:
    """What depends on each host, cluster, datastore, storage array and NAS frame.

    `applications` counts the ids found on a component, `only_here` those of them found on no other
    component of that kind: they lose everything if it fails. A VM row is a dependant by itself;
    storage groups and shares count once however many rows they have.
    """
    ids = F.coalesce(whitespace_tokens(q("App ID")), F.array().cast("array<string>"))
    places = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), q(c).alias("component")) for kind, c in
                                 (("host", "Current Host"), ("cluster", "Cluster"), ("datastore", "Datastore"))]))
    on_vms = vms.select(places.alias("at"), ids.alias("ids")).select("at.kind", "at.component", "ids").where("component is not null")

    def on_storage(rows: DataFrame, kind: str, component: str, dependant: str, app: str) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), q(component).alias("component"), q(dependant).alias("dependant"),
                           q(app).alias("app_id")).where("component is not null")

    stored = (on_storage(san, "array", "SystemDisplayName", "StorageGroupName", "APP -ID")
              .union(on_storage(nas, "frame", "Frame Name", "Path", "APP-ID")))
    dependants = (on_vms.groupBy("kind", "component").agg(F.count("*").alias("dependants"))
                  .union(stored.groupBy("kind", "component").agg(F.count_distinct("dependant"))))
    uses = (on_vms.select("kind", "component", F.explode("ids").alias("app_id"))
            .union(stored.select("kind", "component", "app_id")).where(is_id(F.col("app_id"))))
    # An id found on one component only has equal smallest and largest components.
    alone = (uses.groupBy("kind", "app_id").agg(F.min("component").alias("component"), F.max("component").alias("last"))
             .where("component = last").groupBy("kind", "component").agg(F.count("*").alias("only_here")))
    found = uses.groupBy("kind", "component").agg(F.count_distinct("app_id").alias("applications"))
    keys = ["kind", "component"]
    return (dependants.join(found, keys, "left").join(alone, keys, "left")
            .select(*keys, "dependants", F.coalesce("applications", F.lit(0)).alias("applications"),
                    F.coalesce("only_here", F.lit(0)).alias("only_here")))


def application_recovery(vms: DataFrame, hosts: DataFrame, recovery_points: DataFrame) -> DataFrame:
    """How far back each application has to go to be restored whole, and how many of its servers cannot be.

    `hosts` are (app_id, host) of assets. A server's last backup is the latest that any VM or backup client of
    its name has. `recovery_point` is the oldest of those, `weakest` the server it belongs to.
    """
    tagged = vms.select(F.explode(whitespace_tokens(q("App ID"))).alias("app_id"), server_name(q("VM Name")).alias("name"))
    servers = (tagged.union(hosts.select("app_id", server_name(F.col("host"))))
               .where(is_id(F.col("app_id")) & (F.col("name") != "")).distinct())
    noted = [F.try_to_timestamp(q(c), F.lit("yyyy-MM-dd HH:mm")).cast("timestamp_ntz") for c in ("PPDM Backup", "Last Successful Backup")]
    backups = (vms.select(server_name(q("VM Name")).alias("name"), F.greatest(*noted).alias("at"))
               .union(recovery_points.select(server_name(F.col("Client")), "last_good")))
    last = backups.where("at is not null").groupBy("name").agg(F.max("at").alias("at"))
    oldest = F.min(F.when(F.col("at").isNotNull(), F.struct("at", "name")))
    return (servers.join(last, "name", "left").groupBy("app_id")
            .agg(F.count(F.lit(1)).alias("servers"), F.count_if(F.col("at").isNull()).alias("unprotected"), oldest.alias("oldest"))
            .select("app_id", "servers", "unprotected", F.col("oldest.at").alias("recovery_point"), F.col("oldest.name").alias("weakest")))


SOURCES = ["monitoring", "databases", "middleware", "hardware", "backup", "appliance", "storage"]


def server_name(c: Column) -> Column:
    """A server's text without surrounding white space and domain, in lower case."""
    return F.lower(short_hostname(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")))


def server_reconciliation(names: dict[str, list[DataFrame]]) -> DataFrame:
    """One row per server name with a flag for each source of `SOURCES` that knows it.

    `names` maps each source to one-column tables of names as that source writes them.
    """
    listed = [table.toDF("raw").select(server_name(F.col("raw")).alias("name"), F.lit(source).alias("source"))
              for source in SOURCES for table in names[source]]
    rows = reduce(DataFrame.union, listed).where("name <> ''")
    flags = rows.groupBy("name").agg(*[F.bool_or(F.col("source") == s).alias(f"in_{s}") for s in SOURCES])
    return flags.withColumn("sources", sum(F.col(f"in_{s}").cast("int") for s in SOURCES))


def similar_server_names(servers: DataFrame) -> DataFrame:
    """Names of `server_reconciliation` with one typing error between them that may mean one server.

    Servers are numbered, so names whose digits differ are different servers, and so are two names that one
    source knows.
    """
    checkpoint_dir(servers.sparkSession)
    servers = servers.withColumn("digits", F.regexp_replace("name", "[^0-9]", "")).checkpoint()
    known = F.filter(F.array(*[F.when(F.col(f"in_{s}"), F.lit(s)) for s in SOURCES]), lambda s: s.isNotNull())
    sides = [servers.select(F.col("name").alias(side), known.alias(f"{side}_known"), F.col("sources").alias(f"{side}_sources")) for side in "ab"]
    pairs = one_error_apart(servers, within=("digits",)).join(sides[0], "a").join(sides[1], "b")
    return (pairs.where(~F.arrays_overlap("a_known", "b_known"))
            .select(F.col("a").alias("name"), F.col("b").alias("similar"), F.col("a_sources").alias("sources"), F.col("b_sources").alias("similar_sources")))


# ---- jobs over landed tables -------------------------------------------------------------

def application_estate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = read_table(spark, base_dir, "asset_pages")
    return application_estate(
        inventory.vm_inventory_job(spark, base_dir), assets.view_fields(pages, assets.DB_VIEW, "App_ID", "Asset_ID"),
        assets.view_fields(pages, assets.MIDDLEWARE_VIEW, "App_ID", "Asset_ID"), storage.app_storage_footprint_job(spark, base_dir),
        assets.view_fields(pages, assets.APP_VIEW, "App_ID", "App_Name"))


def application_move_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return application_move_groups(inventory.vm_inventory_job(spark, base_dir), storage.nas_report_job(spark, base_dir),
                                   storage.san_report_job(spark, base_dir))


def migration_waves_job(spark: SparkSession, base_dir: str, most: int = MOST_IN_WAVE) -> DataFrame:
    """Waves of at most `most` applications; only the ids on each VM, share and storage group are kept for it."""
    checkpoint_dir(spark)
    uses = [inventory.vm_inventory_job(spark, base_dir).select("App ID").checkpoint(),
            storage.nas_report_job(spark, base_dir).select("Path", "APP-ID").distinct().checkpoint(),
            storage.san_report_job(spark, base_dir).select("StorageGroupName", "APP -ID").distinct().checkpoint()]
    return migration_waves(application_move_groups(*uses).checkpoint(), ids_together(*uses), most)


def application_recovery_job(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = read_table(spark, base_dir, "asset_pages")
    middleware = assets.view_fields(pages, assets.MIDDLEWARE_VIEW, "App_ID", "SS_Name")
    hosts = (assets.view_fields(pages, assets.DB_VIEW, "App_ID", "Host.Name").toDF("app_id", "host")
             .union(middleware.select("App_ID", host_from_label(F.col("SS_Name")))))
    return application_recovery(inventory.vm_inventory_job(spark, base_dir), hosts, backup.client_recovery_points_job(spark, base_dir))


def outage_impact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return outage_impact(inventory.vm_inventory_job(spark, base_dir), storage.nas_report_job(spark, base_dir),
                         storage.san_report_job(spark, base_dir))


def server_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = read_table(spark, base_dir, "asset_pages")
    return server_reconciliation({
        "monitoring": [inventory.vm_inventory_job(spark, base_dir).select("VM Name"),
                       inventory.host_inventory_job(spark, base_dir).select("Name")],
        "databases": [assets.view_fields(pages, assets.DB_VIEW, "Host.Name")],
        "middleware": [assets.middleware_hosts(pages).select("host")],
        "hardware": [assets.view_fields(pages, assets.HARDWARE_VIEW, "CS_Name")],
        "backup": [backup.backup_jobs_job(spark, base_dir).select("Client")],
        "appliance": [backup.backup_clients_job(spark, base_dir).select("Client")],
        "storage": [storage_hosts(read_table(spark, base_dir, "storage_replies")).select("name")],
    })


def similar_server_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return similar_server_names(server_reconciliation_job(spark, base_dir))
