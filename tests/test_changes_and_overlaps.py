"""Row changes, overlapping intervals and similar names against plain-Python versions, with odd rows."""

import collections
import datetime as dt
import itertools
import random

from rackhouse.operators.changes import row_changes
from rackhouse.operators.intervals import peak_overlap
from rackhouse.operators.similar import one_error_apart
from rackhouse.plans import estate

NAN = float("nan")


def test_row_changes_count_repeated_rows(spark):
    schema = "id string, `a.b` double, c string"
    before = [("same", 1.0, "x"), ("same", 1.0, "x"), ("nan", NAN, None), ("gone", 1.0, "x"), ("two", 1.0, "x"), ("two", 2.0, "x"),
              ("fewer", 1.0, "x"), ("fewer", 1.0, "x"), (None, 1.0, "x"), ("c", 1.0, None)]
    after = [("same", 1.0, "x"), ("same", 1.0, "x"), ("nan", None, None), ("new", 1.0, "x"), ("two", 1.0, "x"), ("two", 2.0, "y"),
             ("fewer", 1.0, "x"), (None, 3.0, "y"), ("c", 1.0, "x")]
    old, new = spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)
    found = lambda a, b: sorted(((r["id"] or "", r["change"], r["columns"]) for r in row_changes(a, b, ["id"]).collect()))
    assert found(old, new) == [("", "changed", ["a.b", "c"]), ("c", "changed", ["c"]), ("fewer", "removed", []), ("gone", "removed", []),
                               ("new", "added", []), ("two", "changed", ["c"])]
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert found(new, old) == sorted((i, swap[change], columns) for i, change, columns in found(old, new))
    assert found(old, old) == [] and found(old.where("false"), new.where("false")) == []


def test_peak_overlap_matches_a_second_by_second_count(spark):
    draw, zero = random.Random(7), dt.datetime(2026, 11, 1, 23, 59, 30)
    rows = []
    for key in ("a", "b", None):
        for _ in range(40):
            start = zero + dt.timedelta(seconds=draw.randrange(60), days=draw.choice([0, 0, 3]))
            rows.append((key, start, start + dt.timedelta(seconds=draw.randrange(-2, 30))))
    rows += [("long", zero, zero + dt.timedelta(days=2)), ("long", zero + dt.timedelta(days=1), zero + dt.timedelta(days=3)), ("none", zero, None), ("none", None, zero)]
    expected = {}
    for key in ("a", "b", None, "long"):
        running = collections.Counter()
        own = [(start, end) for k, start, end in rows if k == key and end > start]
        for start, end in own:
            for second in range(int((end - start).total_seconds())):
                running[start + dt.timedelta(seconds=second)] += 1
        peak = max(running.values())
        at = [moment for moment, n in running.items() if n == peak]
        expected[key] = len(own), peak, min(at), len(at)
    table = spark.createDataFrame(rows, "key string, start timestamp_ntz, end timestamp_ntz")
    assert {r["key"]: tuple(r)[1:] for r in peak_overlap(table, ["key"]).collect()} == expected


def one_error(a, b):
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_one_error_pairs_match_a_comparison_of_all_names(spark):
    draw = random.Random(2)
    names = sorted({"".join(draw.choice("abé1") for _ in range(draw.randint(1, 6))) for _ in range(400)})
    expected = {(a, b) for a, b in itertools.combinations(names, 2) if one_error(a, b)}
    table = spark.createDataFrame([(n,) for n in [*names, *names[:5], None, ""]], "name string")
    got = [tuple(r) for r in one_error_apart(table).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_similar_server_names(spark):
    listed = {"web-1": "monitoring", "web1": "backup", "web2": "backup", "wbe1": "storage", "app1x": "monitoring", "app1": "monitoring"}
    none = spark.createDataFrame([], "n string")
    names = {s: [spark.createDataFrame([(n,) for n, at in listed.items() if at == s] or [("other",)], "n string"), none] for s in estate.SOURCES}
    got = {tuple(r) for r in estate.similar_server_names(estate.server_reconciliation(names)).collect()}
    assert got == {("web-1", "web1", 1, 1), ("wbe1", "web1", 1, 1)}
