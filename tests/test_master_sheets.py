"""Keys and contradictions of hand-kept sheets against plain-Python searches."""

import itertools
import os
import random

import pytest

from rackhouse.operators.keys import minimal_keys, sharing_entries
from rackhouse.plans import storage
from rackhouse.sinks.publish import read_published
from tests import plain


def plain_keys(rows, columns, exceptions):
    entries, found = set(rows), []
    for size in range(1, len(columns) + 1):
        for key in itertools.combinations(sorted(columns), size):
            repeated = len(entries) - len({tuple(r[columns.index(c)] for c in key) for r in entries})
            if repeated <= exceptions * len(entries) and not any(set(k) <= set(key) for k, *_ in found):
                found.append((key, len(entries), repeated))
    return found if entries else []


@pytest.mark.parametrize("exceptions", [0.0, 0.05])
def test_minimal_keys_match_a_search_through_all_sets(spark, exceptions):
    draw = random.Random(9)
    columns = ["b.x", "a", "d", "c"]
    rows = list({(draw.choice("pqrs") + str(draw.randrange(30)), draw.choice(["1", "2", None]), str(i // 2), draw.choice("xyz")) for i in range(150)})
    table = spark.createDataFrame(rows, "`b.x` string, a string, d string, c string")
    got = minimal_keys(table, columns, exceptions)
    assert sorted(got) == sorted(plain_keys(rows, columns, exceptions)) and got
    shared = {tuple(r) for r in sharing_entries(table, ("d",)).collect()}
    assert shared == {r for r in rows if sum(r[2] == other[2] for other in rows) > 1}
    assert minimal_keys(table.where("false"), columns) == []


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_keys_of_the_landed_sheets(spark, data_root, scratch, part):
    folder = os.path.join(data_root, part)
    expected = []
    for sheet, columns in (("nas_master", ["path", "app_id", "frame_name", "owner"]),
                           ("san_master", ["storage_group_name", "server_name", "system_display_name", "app_id", "application_name"])):
        rows = [tuple(r[c] for c in columns) for r in plain.landed(folder, sheet)]
        expected += [(sheet, ",".join(key), *counts) for key, *counts in plain_keys(rows, columns, 0.01)]
    got = storage.master_key_discovery_job(spark, folder, shared_path=f"{scratch}/shared").collect()
    assert plain.counted(got) == plain.counted(expected)
    shared = read_published(spark, f"{scratch}/shared").groupBy("sheet", "columns").count().collect()
    assert {(r[0], r[1]) for r in shared} == {(r[0], r[1]) for r in expected if r[3]}


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_sheet_audit(spark, data_root, part):
    folder = os.path.join(data_root, part)
    ids, arrays, expected = {}, {}, set()
    for _, share in plain.files(plain.landed(folder, "nas_export_lines"), "file_id"):
        cell = share.get("APP-IDs from Share Descriptions")
        ids.setdefault(share.get("Path"), set()).update((cell or "").split() if cell != "NA" else [])
    pages = plain.latest([r for r in plain.landed(folder, "storage_replies") if r["endpoint"] == "storage_groups"], ["request_url"], "reply_id")
    for group in [g for page in pages.values() for g in page["results"]]:
        arrays.setdefault(group["name"], set()).update({group["array"]} - {None})
    for sheet, name, value, issue, found in (("nas_master", "path", "app_id", "application", ids),
                                             ("san_master", "storage_group_name", "system_display_name", "array", arrays)):
        for row in plain.landed(folder, sheet):
            actual = found.get(row[name])
            if row[name] is not None and actual is None:
                expected.add((sheet, row[name], "unreported", None, None))
            elif row[name] is not None and actual and row[value] is not None and row[value] not in actual:
                expected.add((sheet, row[name], issue, row[value], " ".join(sorted(actual))))
    assert plain.counted(storage.master_sheet_audit_job(spark, folder).collect()) == plain.counted(expected) and expected
