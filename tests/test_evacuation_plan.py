"""Evacuation plans keep their rules: no target is overfilled, and no VM stays behind while a target has room."""

import collections
import os
import random

import pytest

from rackhouse.plans import inventory
from rackhouse.sources.landing import read_table

VM = "resource_id string, `Power State` string, `Current Host` string, `Memory Utilization` double"
HOST = "Name string, vCenter string, Cluster string, `Connection state` string, `Maintenance state` string, `Host Memory | GB` double"


def cents(value):
    return round((value or 0) * 100)


def check(vms, hosts):
    plan = {r["vm_id"]: r for r in inventory.evacuation_plan(vms, hosts).collect()}
    rows = [r.asDict() for r in hosts.collect()]
    times = collections.Counter(r["Name"] for r in rows)
    known = {r["Name"]: r for r in rows if r["Name"] is not None and times[r["Name"]] == 1}
    running = [r for r in vms.collect() if r["Power State"] == "poweredOn" and r["Current Host"] in known]
    assert {(r["resource_id"], r["Current Host"], r["Memory Utilization"] or 0.0) for r in running} == {
        (r["vm_id"], r["host"], r["memory_gb"]) for r in plan.values()}
    assert len(plan) == len(running)
    own, sent = collections.Counter(), collections.Counter()
    for r in running:
        own[r["Current Host"]] += cents(r["Memory Utilization"])
        sent[r["Current Host"], plan[r["resource_id"]]["target"]] += cents(r["Memory Utilization"])
    place = lambda name: (known[name]["vCenter"], known[name]["Cluster"])
    usable = collections.defaultdict(list)
    for name, r in known.items():
        if r["Connection state"] == "connected" and r["Maintenance state"] == "notInMaintenance" and None not in place(name):
            usable[place(name)].append(name)
    room = lambda name: cents(known[name]["Host Memory | GB"]) - own[name]
    for r in plan.values():
        others = [t for t in usable[place(r["host"])] if t != r["host"]]
        if r["target"] is None:
            assert all(room(t) - sent[r["host"], t] < cents(r["memory_gb"]) for t in others)
        else:
            assert r["target"] in others and sent[r["host"], r["target"]] <= room(r["target"])
    return plan


def test_plan_of_made_up_clusters(spark):
    draw = random.Random(4)
    hosts = [(f"h{i}", "v", draw.choice(["a", "b", None]), draw.choice(["connected"] * 5 + ["disconnected"]),
              draw.choice(["notInMaintenance"] * 5 + ["inMaintenance", None]), draw.choice([None, 64.0, 128.0, 256.5])) for i in range(40)]
    hosts += [hosts[0], (None, "v", "a", "connected", "notInMaintenance", 999.0)]
    vms = [(f"m{i}", draw.choice(["poweredOn"] * 4 + ["poweredOff", None]), draw.choice(["h1", f"h{draw.randrange(42)}", None]),
            draw.choice([None, 0.0, round(draw.random() * 40, 2)])) for i in range(600)]
    plan = check(spark.createDataFrame(vms, VM), spark.createDataFrame(hosts, HOST))
    assert {r["target"] is None for r in plan.values()} == {True, False}
    assert check(spark.createDataFrame([], VM), spark.createDataFrame(hosts, HOST)) == {}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_plan_of_landed_inventory(spark, data_root, name):
    replies = read_table(spark, os.path.join(data_root, name), "monitor_replies")
    check(inventory.vm_rows(replies).cache(), inventory.host_rows(replies).cache())
