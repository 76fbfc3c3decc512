"""VM and host inventory, attribute bags and tag lists recomputed in plain Python from the landed replies."""

import collections
import datetime as dt
import json
import os

import numpy as np
import pytest

from rackhouse import settings
from rackhouse.plans import inventory
from rackhouse.sources import monitor
from tests import plain

WANTED = {"VirtualMachine": settings.VM_STATS, "HostSystem": settings.HOST_STATS}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def bags(folder):
    """Per listed resource its kind, its properties as (name, value) and its wanted stats as (name, number)."""
    replies = plain.landed(folder, "monitor_replies")
    listed = {}
    for reply in replies:
        if reply["endpoint"] == "resources" and (page := plain.body(reply)):
            for entry in page["resourceList"]:
                if entry.get("identifier") is not None:
                    listed[entry["identifier"]] = reply["resource_kind"]
    answers = {e: plain.latest([r for r in replies if r["endpoint"] == e], ["resource_id"], "reply_id") for e in ("properties", "stats")}
    found = {}
    for resource, kind in listed.items():
        properties = [(p.get("name"), p.get("value")) for p in (answers["properties"].get((resource,)) or {}).get("property") or []]
        values = (answers["stats"].get((resource,)) or {}).get("values") or []
        stats = [s for s in (values[0]["stat-list"]["stat"] if values else []) if s["statKey"]["key"] in WANTED[kind]]
        if any(s.get("data") in (None, []) for s in stats):
            stats = []
        numbers = [s["data"][0] if isinstance(s["data"], list) and isinstance(s["data"][0], (int, float)) else None for s in stats]
        found[resource] = kind, properties, [(s["statKey"]["key"], n) for s, n in zip(stats, numbers)]
    return found


def number(value):
    try:
        return None if value is None else float(value)
    except ValueError:
        return None


def scaled(value, divisor, places=None):
    value = number(value)
    if value is None:
        return None
    return value / divisor if places is None else float(np.rint(value / divisor * 10**places) / 10**places)


def rows(bags, kind, layout):
    for resource, (own, properties, stats) in bags.items():
        if own == kind:
            bag = dict(properties) | dict(stats)
            yield resource, {column: bag.get(attribute) for attribute, column in layout}


def tag_items(text):
    try:
        tags = json.loads(text)
        return [f"<{'None' if t['category'] is None else t['category']}-{'None' if t['name'] is None else t['name']}>" for t in tags] if isinstance(tags, list) else None
    except (TypeError, ValueError, KeyError):
        return None


def test_vm_inventory_has_all_24_columns_right(spark, folder, bags):
    expected = []
    for _, r in rows(bags, "VirtualMachine", settings.VM_LAYOUT):
        free = None if None in (number(r["Disk Capacity"]), number(r["Disk Utlization (TB)"])) else number(r["Disk Capacity"]) - number(r["Disk Utlization (TB)"])
        tags = tag_items(r["Vsphere"])
        expected.append((
            *[r[c] for c in ("VM Name", "Power State", "VCenter Folder", "App ID", "VM Hardware Version", "VM Tools Version", "Operating System",
                             "Guest IP Address", "MAC Address")],
            scaled(r["Memory"], 1024**2), scaled(r["Memory Utilization"], 1024**2, 2), r["Virtual CPU"], r["Cores Per Socket"],
            scaled(r["CPU Usage"], 1, 4), scaled(r["Total Disk Space"], 1024, 2), scaled(r["Disk Utlization (TB)"], 1024, 2), scaled(free, 1024, 2),
            *[r[c] for c in ("Current Host", "Cluster", "vCenter", "Datastore", "PPDM Backup", "Last Successful Backup")],
            "none" if tags is None else json.dumps(tags, separators=(",", ":"), ensure_ascii=False)))
    table = inventory.vm_inventory_job(spark, folder)
    assert len(table.columns) == 24 and plain.counted(table.collect()) == plain.counted(expected)


def test_host_inventory_has_all_25_columns_right(spark, folder, bags):
    expected = []
    for _, r in rows(bags, "HostSystem", settings.HOST_LAYOUT):
        expected.append((
            *[r[c] for c in ("Name", "Cert END", "vCenter", "Datacenter", "Cluster")], r["Mgm IP"] and r["Mgm IP"].split(",")[-1],
            *[r[c] for c in ("ESXi Version", "HW Model", "HW Serial no", "Maintenance state", "Connection state")],
            scaled(r["Datastore Disk Space"], 1024**4, 2), r["Socket"], r["Cores"], number(r["vCPU Allocated"]), scaled(r["Host CPU Usage %"], 1, 2),
            scaled(r["Host Memory | GB"], 1024**2, 2), number(r["Memory Allocated | GB"]), scaled(r["Host Mem Usage %"], 1, 2),
            scaled(r["Memory Reserved %"], 1, 2), number(r["Memory Overhead"]), r["CPU Model"], scaled(r["System|Uptime (Day(s))"], 86400, 2),
            r["Name"] and r["Name"].split(".")[0], scaled(r["Disk Utilization | GB"], 1024, 2)))
    table = inventory.host_inventory_job(spark, folder)
    assert len(table.columns) == 25 and plain.counted(table.collect()) == plain.counted(expected)


def test_attribute_bags_keep_their_order(spark, folder, bags):
    got = collections.defaultdict(list)
    for r in inventory.merge_attributes_job(spark, folder).collect():
        got[r["resource_id"]].append((r["ord"], r["name"], r["value"]))
    assert got.keys() == bags.keys()
    for resource, (_, properties, stats) in bags.items():
        items = sorted(got[resource], key=lambda item: item[0] or 0)
        names = [*properties, *stats]
        assert [i[0] for i in items] == (list(range(len(names))) or [None])
        got_items = [(name, number(value) if (at or 0) >= len(properties) else value) for at, name, value in items]
        assert got_items == (names or [(None, None)])


def test_properties_are_those_of_the_latest_reply(spark, folder, bags):
    replies = [r for r in plain.landed(folder, "monitor_replies") if r["endpoint"] == "properties"]
    expected = [(resource, pos, item.get("name"), item.get("value")) for (resource,), found in plain.latest(replies, ["resource_id"], "reply_id").items()
                for pos, item in enumerate(found.get("property") or [])]
    got = inventory.resource_properties_job(spark, folder).select("resource_id", "pos", "name", "value").collect()
    assert plain.counted(got) == plain.counted(expected)


def test_replies_are_merged_without_a_broadcast(spark):
    """Shuffled replies look small, but the attributes read from them grow with the number of resources."""
    page = '{"resourceList": [{"identifier": "a"}, {"identifier": "b"}]}'
    listed = '{"property": [{"name": "p", "value": "1"}, {"name": "q", "value": "2"}, {"name": "p", "value": "3"}]}'
    stats = '{"values": [{"stat-list": {"stat": [{"statKey": {"key": "s"}, "data": [4.5]}]}}]}'
    rows = [(1, "resources", None, page), (2, "properties", "a", listed), (3, "stats", "a", stats)]
    replies = spark.createDataFrame([(i, "VirtualMachine", e, r, 0, dt.datetime(2026, 11, 30), 200, b) for i, e, r, b in rows],
                                    "reply_id long, resource_kind string, endpoint string, resource_id string, page int, "
                                    "fetched_at timestamp_ntz, status int, body string")
    wide = monitor.attribute_columns(replies, "VirtualMachine", ["p", "s"], ["s"])
    assert sorted(map(tuple, wide.collect())) == [("a", "3", "4.5"), ("b", None, None)]
    bags = inventory.attribute_bags(replies, {"VirtualMachine": ["s"]})
    assert sorted((r["resource_id"], r["ord"], r["value"]) for r in bags.collect() if r["name"]) == [
        ("a", 0, "1"), ("a", 1, "2"), ("a", 2, "3"), ("a", 3, "4.5")]
    for table in (wide, bags):
        assert "Broadcast" not in table._jdf.queryExecution().executedPlan().toString()
