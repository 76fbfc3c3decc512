"""VM and host inventory from the monitoring API, and reports built on them."""

from __future__ import annotations

import datetime as dt
from heapq import heappush, heapreplace
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse import settings
from rackhouse.functions import (format_tags, last_list_item, remaining_capacity, round_half_even, scale,
                                 short_hostname, tag_text, to_double)
from rackhouse.operators.changes import row_changes
from rackhouse.operators.reshape import attribute_pivot, q
from rackhouse.sources import monitor
from rackhouse.sources.landing import read_table

EVACUATION_SHARES = 16  # tasks among which the hosts of one cluster are dealt


def attribute_bags(replies: DataFrame, wanted_stats: dict[str, list[str]] | None = None) -> DataFrame:
    """Ordered attribute bags (properties then stats) of every listed resource."""
    wanted = wanted_stats or {"VirtualMachine": settings.VM_STATS, "HostSystem": settings.HOST_STATS}
    ids = monitor.resource_ids(replies)
    return monitor.merge_attributes(ids, monitor.resource_properties(replies),
                                    monitor.latest_metrics(replies, wanted))


def wide_rows(replies: DataFrame, kind: str, layout: list[tuple[str, str]], stats: list[str]) -> DataFrame:
    """One row per listed resource of `kind`, one column per attribute of `layout`, renamed."""
    wide = monitor.attribute_columns(replies, kind, [a for a, _ in layout], stats)
    return wide.select("resource_id", *[q(a).alias(c) for a, c in layout])


def vm_rows(replies: DataFrame, layout: list[tuple[str, str]] = settings.VM_LAYOUT,
            legacy_remaining: bool = False) -> DataFrame:
    """VM inventory with the resource id kept in front (unit conversions as published)."""
    vm = wide_rows(replies, "VirtualMachine", layout, settings.VM_STATS)
    tags = format_tags(q("Vsphere"))
    return vm.select(
        "resource_id", "VM Name", "Power State", "VCenter Folder", "App ID", "VM Hardware Version",
        "VM Tools Version", "Operating System", "Guest IP Address", "MAC Address",
        scale(q("Memory"), 1024.0 ** 2).alias("Memory"),
        scale(q("Memory Utilization"), 1024.0 ** 2, 2).alias("Memory Utilization"),
        "Virtual CPU", "Cores Per Socket",
        round_half_even(to_double(q("CPU Usage")), 4).alias("CPU Usage"),
        scale(q("Total Disk Space"), 1024.0, 2).alias("Total Disk Space"),
        scale(q("Disk Utlization (TB)"), 1024.0, 2).alias("Disk Utlization (TB)"),
        remaining_capacity(q("Disk Capacity"), q("Disk Utlization (TB)"), legacy_remaining)
        .alias("Disk Capacity Remaining"),
        "Current Host", "Cluster", "vCenter", "Datastore", "PPDM Backup", "Last Successful Backup",
        tag_text(tags).alias("Vsphere Tags"),
    )


def host_rows(replies: DataFrame, layout: list[tuple[str, str]] = settings.HOST_LAYOUT) -> DataFrame:
    """Host inventory with the resource id kept in front (unit conversions as published)."""
    h = wide_rows(replies, "HostSystem", layout, settings.HOST_STATS)
    return h.select(
        "resource_id", "Name", "Cert END", "vCenter", "Datacenter", "Cluster",
        last_list_item(q("Mgm IP")).alias("Mgm IP"),
        "ESXi Version", "HW Model", "HW Serial no", "Maintenance state", "Connection state",
        scale(q("Datastore Disk Space"), 1024.0 ** 4, 2).alias("Datastore Disk Space"),
        "Socket", "Cores",
        to_double(q("vCPU Allocated")).alias("vCPU Allocated"),
        round_half_even(to_double(q("Host CPU Usage %")), 2).alias("Host CPU Usage %"),
        scale(q("Host Memory | GB"), 1024.0 ** 2, 2).alias("Host Memory | GB"),
        to_double(q("Memory Allocated | GB")).alias("Memory Allocated | GB"),
        round_half_even(to_double(q("Host Mem Usage %")), 2).alias("Host Mem Usage %"),
        round_half_even(to_double(q("Memory Reserved %")), 2).alias("Memory Reserved %"),
        to_double(q("Memory Overhead")).alias("Memory Overhead"),
        "CPU Model",
        scale(q("System|Uptime (Day(s))"), 86400.0, 2).alias("System|Uptime (Day(s))"),
        short_hostname(q("Name")).alias("SD_Name"),
        scale(q("Disk Utilization | GB"), 1024.0, 2).alias("Disk Utilization"),
    )


def vm_inventory(replies: DataFrame) -> DataFrame:
    """The published VM table: 24 columns, one row per listed VM."""
    return vm_rows(replies).drop("resource_id")


def host_inventory(replies: DataFrame) -> DataFrame:
    """The published host table: 25 columns, one row per listed host."""
    return host_rows(replies).drop("resource_id")


def host_name_parts(hosts: DataFrame) -> DataFrame:
    """Each host's short name and its last listed management address."""
    return hosts.select("Name", short_hostname(q("Name")).alias("short_name"), q("Mgm IP").alias("mgmt_ip"))


def vm_tag_lists(bags: DataFrame, tag_attribute: str = "summary|tagJson") -> DataFrame:
    """Each VM's tag JSON as a list of `<category-name>` items (NULL when unusable) and as text."""
    vm = attribute_pivot(bags.where(F.col("resource_kind") == "VirtualMachine"), ["resource_id"], [tag_attribute])
    tags = format_tags(q(tag_attribute))
    return vm.select("resource_id", tags.alias("tags"), tag_text(tags).alias("tag_text"))


def host_cert_expiry(hosts: DataFrame, as_of: dt.date = dt.date(2026, 11, 30), within_days: int = 90) -> DataFrame:
    """Hosts whose certificate ends before `as_of + within_days` (already expired ones included)."""
    cert_end = F.try_to_timestamp(q("Cert END"), F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    start = F.lit(dt.datetime(as_of.year, as_of.month, as_of.day)).cast("timestamp_ntz")
    limit = start + F.make_dt_interval(F.lit(within_days))
    rows = hosts.select("Name", "Cluster", cert_end.alias("cert_end")).where(F.col("cert_end").isNotNull())
    days = F.floor((F.unix_micros(F.col("cert_end").cast("timestamp")) -
                    F.unix_micros(start.cast("timestamp"))) / F.lit(86_400_000_000)).cast("int")
    return rows.where(F.col("cert_end") < limit).withColumn("days_left", days)


def host_vm_rollup(vms: DataFrame, hosts: DataFrame) -> DataFrame:
    """Memory and vCPUs claimed by the VMs of each host against the host's own memory."""
    per_host = vms.groupBy(q("Current Host").alias("host")).agg(
        F.count(F.lit(1)).alias("vms"),
        F.count_if(q("Power State") == "poweredOn").alias("powered_on"),
        F.sum("Memory").alias("vm_memory_gb"),
        F.sum(q("Virtual CPU").try_cast("bigint")).alias("vcpus"),
    )
    host_mem = hosts.groupBy(F.col("Name").alias("host")).agg(F.max(q("Host Memory | GB")).alias("host_memory_gb"))
    joined = per_host.join(host_mem, per_host["host"].eqNullSafe(host_mem["host"]), "left").drop(host_mem["host"])
    ratio = F.when(F.col("host_memory_gb") != 0, F.col("vm_memory_gb") / F.col("host_memory_gb"))
    return joined.select("host", "vms", "powered_on", "vm_memory_gb", "vcpus", "host_memory_gb", ratio.alias("ratio"))


def cluster_capacity(vms: DataFrame, hosts: DataFrame) -> DataFrame:
    """Hosts and VMs per cluster: counts, host memory, vCPU allocation and mean host CPU use."""
    h = hosts.groupBy(F.col("Cluster").alias("cluster")).agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum(q("Host Memory | GB")).alias("memory_gb"),
        F.sum(q("vCPU Allocated")).alias("vcpu_allocated"),
        F.avg(q("Host CPU Usage %")).alias("cpu_usage_avg"),
    )
    v = vms.groupBy(F.col("Cluster").alias("cluster")).agg(F.count(F.lit(1)).alias("vms"))
    j = h.join(v, h["cluster"].eqNullSafe(v["cluster"]), "full")
    return j.select(F.coalesce(h["cluster"], v["cluster"]).alias("cluster"),
                    F.coalesce(h["hosts"], F.lit(0)).alias("hosts"), "memory_gb", "vcpu_allocated",
                    "cpu_usage_avg", F.coalesce(v["vms"], F.lit(0)).alias("vms"))


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """VMs and hosts added, removed or changed between the inventories made from two sets of replies."""
    tables = [row_changes(rows(before), rows(after), ["resource_id"]).select(F.lit(name).alias("table"), "*")
              for name, rows in (("vm_inventory", vm_rows), ("host_inventory", host_rows))]
    return tables[0].union(tables[1])


def evacuation_plan(vms: DataFrame, hosts: DataFrame) -> DataFrame:
    """Where each running VM can go while its host alone is emptied for maintenance; `target` is null if nowhere.

    Targets are the other usable hosts of the same vCenter and cluster, with the memory that their own running
    VMs leave. Each host's VMs go, largest first, to the target with most room left. A VM that does not fit
    there fits nowhere, so none stays unplaced while a target has room for it. Hosts whose name is missing or
    occurs twice take no part. One task plans whole hosts; a cluster's hosts are dealt to several tasks.
    """
    hundredths = lambda c: F.round(F.coalesce(c, F.lit(0.0)) * 100).cast("bigint")  # both tables have two decimals
    named = (hosts.where("Name is not null").groupBy("Name").agg(F.count("*").alias("n"), *(
        F.first(q(c)).alias(alias) for c, alias in (("vCenter", "vcenter"), ("Cluster", "cluster"), ("Connection state", "connection"),
                                                    ("Maintenance state", "maintenance"), ("Host Memory | GB", "memory"))))
             .where("n = 1").withColumnRenamed("Name", "host"))
    memory = F.coalesce(q("Memory Utilization"), F.lit(0.0))
    running = (vms.where(q("Power State") == "poweredOn")
               .select(F.col("resource_id").alias("vm_id"), q("Current Host").alias("host"), memory.alias("memory_gb"), hundredths(memory).alias("need"))
               .join(named.select("host", "vcenter", "cluster"), "host"))
    used = running.groupBy("host").agg(F.sum("need").alias("used"))
    targets = (named.where("connection = 'connected' and maintenance = 'notInMaintenance' and vcenter is not null and cluster is not null")
               .join(used, "host", "left")
               .select(F.col("vcenter").alias("in_vcenter"), F.col("cluster").alias("in_cluster"),
                       F.explode(F.sequence(F.lit(0), F.lit(EVACUATION_SHARES - 1))).alias("in_share"), "host",
                       (hundredths(F.col("memory")) - F.coalesce("used", F.lit(0))).alias("room")))
    dealt = running.withColumn("share", F.pmod(F.hash("host"), F.lit(EVACUATION_SHARES)))

    def plan(leaving, staying):
        leaving = leaving.sort_by([("host", "ascending"), ("need", "descending"), ("vm_id", "ascending")])
        rooms = sorted(zip(staying["room"].to_pylist(), staying["host"].to_pylist()), key=lambda r: (-r[0], r[1]))
        placed = []
        for host, machines in groupby(zip(leaving["host"].to_pylist(), leaving["need"].to_pylist()), key=itemgetter(0)):
            untouched, touched = (r for r in rooms if r[1] != host), []
            following = next(untouched, None)
            for _, need in machines:
                if following and (not touched or following[0] >= -touched[0][0]):
                    heappush(touched, (-following[0], following[1]))
                    following = next(untouched, None)
                fits = bool(touched) and -touched[0][0] >= need
                placed.append(touched[0][1] if fits else None)
                if fits:
                    heapreplace(touched, (touched[0][0] + need, touched[0][1]))
        return leaving.select(["vm_id", "host", "memory_gb"]).append_column("target", pa.array(placed, pa.string()))

    return (dealt.groupBy("vcenter", "cluster", "share").cogroup(targets.groupBy("in_vcenter", "in_cluster", "in_share"))
            .applyInArrow(plan, "vm_id string, host string, memory_gb double, target string"))


# ---- jobs over landed tables -------------------------------------------------------------

def _replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "monitor_replies")


def resource_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitor.resource_ids(_replies(spark, base_dir))


def resource_properties_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitor.resource_properties(_replies(spark, base_dir))


def latest_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    wanted = {"VirtualMachine": settings.VM_STATS, "HostSystem": settings.HOST_STATS}
    return monitor.latest_metrics(_replies(spark, base_dir), wanted)


def merge_attributes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return attribute_bags(_replies(spark, base_dir))


def vm_inventory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return vm_inventory(_replies(spark, base_dir))


def host_inventory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return host_inventory(_replies(spark, base_dir))


def host_name_parts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return host_name_parts(host_inventory(_replies(spark, base_dir)))


def vm_tag_lists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    machines = _replies(spark, base_dir).where(F.col("resource_kind") == "VirtualMachine")
    return vm_tag_lists(attribute_bags(machines))


def host_cert_expiry_job(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2026, 11, 30)) -> DataFrame:
    return host_cert_expiry(host_inventory(_replies(spark, base_dir)), as_of)


def host_vm_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    replies = _replies(spark, base_dir)
    return host_vm_rollup(vm_rows(replies), host_rows(replies))


def cluster_capacity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    replies = _replies(spark, base_dir)
    return cluster_capacity(vm_rows(replies), host_rows(replies))


def evacuation_plan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the running VMs of each host can go while it is under maintenance."""
    replies = _replies(spark, base_dir)
    return evacuation_plan(vm_rows(replies), host_rows(replies))


def snapshot_changes_job(spark: SparkSession, base_dir: str, since: dt.datetime = dt.datetime(2026, 11, 30, 2, 25)) -> DataFrame:
    """What changed in the inventory since a moment of the run: the replies landed before it against all of them."""
    replies = _replies(spark, base_dir)
    return snapshot_changes(replies.where(F.col("fetched_at") < F.lit(since).cast("timestamp_ntz")), replies)


# Reference statement (DuckDB dialect) over the landed tables, used by the tests.
RESOURCE_IDS_SQL = """
WITH pages AS (
  SELECT DISTINCT reply_id, resource_kind, body FROM monitor_replies
  WHERE endpoint = 'resources' AND status = 200 AND json_valid(body))
SELECT resource_kind, json_extract_string(e, '$.identifier') AS resource_id
FROM pages, unnest(json_extract(body, '$.resourceList[*]')) AS t(e)
WHERE json_extract_string(e, '$.identifier') IS NOT NULL
"""
