"""Reports across all sources, on small hand-written tables with repeated rows, blanks and NULLs."""

import datetime as dt

from rackhouse.plans import estate

VMS = "`App ID` string, Memory double, `Current Host` string, Cluster string, Datastore string"
NAS = "Path string, `APP-ID` string, `Frame Name` string"
SAN = "StorageGroupName string, `APP -ID` string, SystemDisplayName string"


def _tables(spark):
    vms = spark.createDataFrame([("A B", 4.0, "h1", "c1", "d1"), ("B  B", None, "h2", "c1", "d1"), (" ", 1.0, "h2", None, "d1"),
                                 (None, 2.0, "h3", "c2", None), ("F", 8.0, None, "c2", "d2")], VMS)
    nas = spark.createDataFrame([("/p", "C", "f1"), ("/p", "B", "f1"), ("/p", "B", "f1"), (None, "D", "f1"), (None, "E", "f2"), ("/q", " ", "f2"), ("/r", None, None)], NAS)
    san = spark.createDataFrame([("g1", "D", "a1"), ("g1", "D", "a1"), ("g2", "D", "a2"), (None, "E", "a2"), ("g3", None, "a3")], SAN)
    return vms, nas, san


def test_move_groups(spark):
    got = sorted(map(tuple, estate.application_move_groups(*_tables(spark)).collect()))
    assert got == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1), ("E", "E", 1), ("F", "F", 1)]


def test_outage_impact(spark):
    got = {(r.kind, r.component): (r.dependants, r.applications, r.only_here) for r in estate.outage_impact(*_tables(spark)).collect()}
    assert got == {
        ("host", "h1"): (1, 2, 1), ("host", "h2"): (2, 1, 0), ("host", "h3"): (1, 0, 0),
        ("cluster", "c1"): (2, 2, 2), ("cluster", "c2"): (2, 1, 1), ("datastore", "d1"): (3, 2, 2), ("datastore", "d2"): (1, 1, 1),
        ("frame", "f1"): (1, 3, 3), ("frame", "f2"): (1, 1, 1), ("array", "a1"): (1, 1, 0), ("array", "a2"): (1, 2, 1), ("array", "a3"): (1, 0, 0)}


def test_application_estate(spark):
    vms, _, _ = _tables(spark)
    assets = spark.createDataFrame([("A", "1"), ("A", "1"), ("A", "2"), (None, "3"), ("", "4")], "App_ID string, Asset_ID string")
    footprint = spark.createDataFrame([("B", 1.5, 0.0), (" ", 1.0, 1.0)], "app_id string, nas_tb double, san_tb double")
    registry = spark.createDataFrame([("B", "two"), ("B", "one"), ("Z", None)], "App_ID string, App_Name string")
    got = sorted(map(tuple, estate.application_estate(vms, assets, assets.where("Asset_ID = '2'"), footprint, registry).collect()))
    assert got == [("A", None, False, 1, 4.0, 2, 1, 0.0, 0.0), ("B", "one", True, 2, 4.0, 0, 0, 1.5, 0.0),
                   ("F", None, False, 1, 8.0, 0, 0, 0.0, 0.0), ("Z", None, True, 0, 0.0, 0, 0, 0.0, 0.0)]


def test_server_reconciliation(spark):
    def names(*found):
        return [spark.createDataFrame([(n,) for n in found], "n string")]

    none = names()
    got = estate.server_reconciliation({"monitoring": names(" Web1.corp ", "web1") + names("Bdé"), "databases": names("WEB1\t", None, "", ".x"),
                                        "middleware": none, "hardware": none, "backup": names("bde"), "appliance": none, "storage": none})
    assert {r.name: (r.in_monitoring, r.in_databases, r.in_backup, r.in_storage, r.sources) for r in got.collect()} == {
        "web1": (True, True, False, False, 2), "bdé": (True, False, False, False, 1), "bde": (False, False, True, False, 1)}


def test_application_recovery(spark):
    vms = spark.createDataFrame([
        ("A B", "Web1.corp", "2026-11-20 10:00", None), ("A", "web2", "never", None), (" ", "web2", None, "2026-11-21 09:00"),
        ("C", "web3", "bad", ""), ("C  C", None, "2026-11-20 10:00", None), (None, "web1", None, "2026-11-19 10:00"), ("D", " .x", None, None)],
        "`App ID` string, `VM Name` string, `PPDM Backup` string, `Last Successful Backup` string")
    hosts = spark.createDataFrame([("A", " WEB1 "), ("B", "db1"), ("B", "db2"), ("E", "db1"), (None, "db1"), ("", "db1")], "app_id string, host string")
    at = lambda day, hour=0: dt.datetime(2026, 11, day, hour)
    points = spark.createDataFrame([("DB1.corp", at(20, 10)), ("db1", at(1)), ("web3", None), ("web2", at(2))], "Client string, last_good timestamp_ntz")
    got = {r[0]: tuple(r)[1:] for r in estate.application_recovery(vms, hosts, points).collect()}
    assert got == {"A": (2, 0, at(20, 10), "web1"), "B": (3, 1, at(20, 10), "db1"), "C": (1, 1, None, None), "E": (1, 0, at(20, 10), "db1")}
