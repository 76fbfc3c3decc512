"""Storage reports, asset tables, sheets and backup lists recomputed in plain Python from the landed tables."""

import collections
import json
import os
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest

from rackhouse.plans import assets, backup, nightly, storage
from rackhouse.sources.delimited import SPREADSHEET_NULL_TOKENS
from tests import plain

TIB = 1024.0**4


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def size_in_tib(size, unit):
    try:
        exact = float(size) * 1024.0**"bkMGTP".index(unit) / TIB
    except (TypeError, ValueError):
        return None
    return float(Decimal(exact).quantize(Decimal("0.01"), ROUND_HALF_EVEN))


def test_nas_report(spark, folder):
    master = collections.defaultdict(list)
    for row in plain.landed(folder, "nas_master"):
        master[row["path"]].append(row)
    expected = []
    for _, cells in plain.files(plain.landed(folder, "nas_export_lines"), "file_id"):
        share = {name: None if cell in SPREADSHEET_NULL_TOKENS else cell for name, cell in cells.items()}
        for entry in master.get(share.get("Path")) or [{}]:
            own = share.get("APP-IDs from Share Descriptions")
            ids = (own if own is not None else entry.get("app_id") or "").split() or [None]
            for app in ids:
                for client in (share.get("Clients") or "").split() or [None]:
                    expected.append((share.get("Path"), size_in_tib(share.get("Allocated Size"), share.get("Allocated Unit")),
                                     size_in_tib(share.get("Used Size"), share.get("Used Unit")), client, share.get("Cluster"), entry.get("frame_name"), app))
    got = storage.nas_report_job(spark, folder).select("Path", "Allocated", "Used", "Clients", "Cluster", "Frame Name", "APP-ID")
    assert plain.counted(got.collect()) == plain.counted(expected)


def test_san_report_with_its_hosts(spark, folder):
    replies, master = plain.landed(folder, "storage_replies"), plain.landed(folder, "san_master")
    names = "storage_group_name", "server_name", "system_display_name", "app_id", "application_name"

    def side(endpoint, items, key, sizes):
        pages = plain.latest([r for r in replies if r["endpoint"] == endpoint], ["request_url"], "reply_id")
        for item in [i for page in pages.values() for i in page[items]]:
            tib = [None if item.get(s) is None else float(np.rint(item[s] / TIB * 100) / 100) for s in sizes]
            for entry in [m for m in master if m[key] == item["name"]] or [{}]:
                row = {name: entry.get(name) for name in names} | {key: item["name"]}
                yield row["storage_group_name"], *tib, *[row[n] for n in names[1:]]

    groups = plain.counted(side("storage_groups", "results", "storage_group_name", ("total_size", "allocated_size")))
    hosts = plain.counted(side("storage_hosts", "data", "server_name", ("san_capacity_bytes", "used_san_capacity_bytes")))
    expected = {row: groups[row] * hosts[row] or groups[row] + hosts[row] for row in groups | hosts}
    assert plain.counted(storage.san_report_job(spark, folder).select(*storage.SAN_KEYS).collect()) == expected


def flattened(value, path=()):
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from flattened(inner, (*path, key))
    else:
        yield ".".join(path), value


def cell(value):
    """A value as text that does not depend on whether a column holds numbers, lists or text."""
    if isinstance(value, float) and value.is_integer():
        value = int(value)
    return value if value is None or isinstance(value, str) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)


@pytest.mark.parametrize("view, job, added", [
    (assets.DB_VIEW, assets.database_assets_job, {"DB_Version_Short"}),
    (assets.MIDDLEWARE_VIEW, assets.middleware_assets_job, set()),
    (assets.HARDWARE_VIEW, assets.hardware_lifecycle_job, {"CS_Installation_Date", "Assumed HW Expiration Date"}),
    (assets.APP_VIEW, assets.application_assets_job, set())])
def test_asset_tables(spark, folder, view, job, added):
    pages = plain.latest([p for p in plain.landed(folder, "asset_pages") if p["endpoint"] == "data" and p["view_name"] == view], ["skip"], "page_id")
    table = job(spark, folder)
    columns = [c for c in table.columns if c not in added]
    expected, known = [], set()
    for record in [r for page in pages.values() for r in page["data"]]:
        flat = dict(flattened(record))
        known |= {name for name in flat if name.lower() not in {k.lower() for k in known}}
        if flat.get("SS_Name") and view == assets.MIDDLEWARE_VIEW:
            flat["SS_Name"] = flat["SS_Name"].split(" ")[-1].split(".")[0]
        expected.append([cell(flat.get(c)) for c in columns])
    assert {c.lower() for c in columns} | added >= {k.lower() for k in known} - {c.lower() for c in added}
    got = [[cell(row[c]) for c in columns] for row in table.collect()]
    assert plain.counted(got) == plain.counted(expected)
    if "DB_Version_Short" in added:
        assert all(r["DB_Version_Short"] == (r["DB_Version_Number"] and ".".join(r["DB_Version_Number"].split(".")[:2])) for r in table.collect())


def test_sheets_and_client_reports(spark, folder):
    rows = [(line["sheet_name"], line["line_no"], cells) for line, cells in plain.files(plain.landed(folder, "lifecycle_sheets"), "sheet_name")]
    table = assets.end_of_life_catalog_job(spark, folder)
    names = [c for c in table.columns if c not in ("sheet_name", "line_no", "Short_Version")]
    assert set(names) == {name for *_, cells in rows for name in cells}
    short = lambda version: version and ".".join(version.split(".")[:2])
    assert plain.counted(table.select("sheet_name", "line_no", *names, "Short_Version").collect()) == plain.counted(
        (sheet, line, *map(cells.get, names), short(cells.get("Version"))) for sheet, line, cells in rows)

    rows = [(line["file_id"], line["host"], line["line_no"], cells) for line, cells in plain.files(plain.landed(folder, "client_report_lines"), "file_id", ";")]
    table = backup.backup_clients_job(spark, folder)
    names = [c for c in table.columns if c not in ("file_id", "host", "line_no", "ClientName")]
    assert plain.counted(table.select("file_id", "host", "line_no", *names, "ClientName").collect()) == plain.counted(
        (*at, *map(cells.get, names), cells.get("Client") and cells["Client"].split(".")[0])
        for *at, cells in rows if any(cells.get(name) != name for name in names))


def test_first_pass_servers_and_links_to_retry(spark, folder):
    reports = {r["report_id"]: r for r in plain.landed(folder, "backup_reports")}
    listed = {(reports[line["report_id"]]["fleet"], cells.get("Server")) for line, cells in plain.files(plain.landed(folder, "backup_report_lines"), "report_id")
              if line["report_id"] in reports and reports[line["report_id"]]["attempt"] == 1 and reports[line["report_id"]]["status"] == 200}
    assert {tuple(r) for r in backup.distinct_servers_job(spark, folder).collect()} == listed
    missing = {(s["fleet"], s["server"]) for s in plain.landed(folder, "backup_servers")} - listed
    links = backup.xml_report_links_job(spark, folder).collect()
    assert plain.counted(backup.retry_worklist_job(spark, folder).collect()) == plain.counted(
        (r["fleet"], r["server"], r["node_id"], r["link"]) for r in links if (r["fleet"], r["server"]) in missing)


def test_sheet_is_published_unchanged(spark, folder):
    assert plain.counted(nightly.storage_analysis_load_job(spark, folder).collect()) == plain.counted(
        row.values() for row in plain.landed(folder, "nas_master"))
