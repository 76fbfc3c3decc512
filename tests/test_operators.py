import math

from rackhouse.operators.joins import lookup_coalesce, reconcile_outer
from rackhouse.operators.reshape import (attribute_pivot, dedupe_columns, drop_repeated_headers, explode_tokens,
                                         nan_to_null, union_by_name)


def test_pivot_last_duplicate_wins_and_empty_bag_keeps_row(spark):
    bag = spark.createDataFrame(
        [("r1", 0, "cpu", "1"), ("r1", 1, "name", "vm1"), ("r1", 2, "cpu", "2"), ("r2", None, None, None),
         ("r3", 0, "other", "x")], "id string, ord int, name string, value string")
    wide = attribute_pivot(bag, ["id"], ["cpu", "name"])
    got = {r.id: (r.cpu, r.name) for r in wide.collect()}
    assert got == {"r1": ("2", "vm1"), "r2": (None, None), "r3": (None, None)}
    again = {r.id: (r.cpu, r.name) for r in attribute_pivot(bag.repartition(7), ["id"], ["cpu", "name"]).collect()}
    assert again == got


def test_drop_repeated_headers(spark):
    df = spark.createDataFrame([("Client", "Type"), ("Client", "nfs"), ("c1", "cifs")], "Client string, Type string")
    assert sorted(r.Type for r in drop_repeated_headers(df).collect()) == ["cifs", "nfs"]


def test_dedupe_columns_keeps_first_by_position(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["Name", "name", "x", "X"])
    out = dedupe_columns(df)
    assert out.columns == ["Name", "x"]
    assert tuple(out.first()) == (1, 3)
    same = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int").toDF("x", "y", "x")
    assert dedupe_columns(same).columns == ["x", "y"] and tuple(dedupe_columns(same).first()) == (1, 2)


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"), "a"), (float("inf"), "b"), (None, "c"), (1.5, "d")], "x double, s string")
    got = [r.x for r in nan_to_null(df).orderBy("s").collect()]
    assert got[0] is None and math.isinf(got[1]) and got[2] is None and got[3] == 1.5


def test_explode_tokens_cross_product(spark):
    df = spark.createDataFrame([("s1", "A B", "c1 c2 c3"), ("s2", " ", None)], "p string, app string, cl string")
    out = explode_tokens(explode_tokens(df, "app"), "cl")
    rows = out.collect()
    assert len([r for r in rows if r.p == "s1"]) == 6
    assert [(r.app, r.cl) for r in rows if r.p == "s2"] == [(None, None)]


def test_lookup_coalesce_null_keys_match_and_duplicates_multiply(spark):
    shares = spark.createDataFrame([("/a", None), ("/b", "OWN"), (None, None)], "Path string, app string")
    master = spark.createDataFrame([("/a", "M1", "f1"), ("/b", "M2", "f2"), ("/b", "M3", "f3"), (None, "MN", "fn")],
                                   "Path string, app string, frame string")
    out = lookup_coalesce(shares, master, ["Path"], ["app"]).collect()
    got = sorted((r.Path or "", r.app, r.frame) for r in out)
    assert got == [("", "MN", "fn"), ("/a", "M1", "f1"), ("/b", "OWN", "f2"), ("/b", "OWN", "f3")]


def test_reconcile_outer_pairs_and_separates(spark):
    left = spark.createDataFrame([("g", 1.0, "l")] * 2 + [("h", 2.0, "l")], "k string, size double, side string")
    right = spark.createDataFrame([("g", 1.0, "r")] * 3 + [("h", 2.01, "r")], "k string, size double, side string")
    out = reconcile_outer(left, right, ["k", "size"], indicator="_merge")
    rows = out.collect()
    assert len([r for r in rows if r._merge == "both"]) == 6
    assert sorted((r.k, r.size, r._merge) for r in rows if r._merge != "both") == [
        ("h", 2.0, "left_only"), ("h", 2.01, "right_only")]
    assert set(out.columns) >= {"side_x", "side_y"}


def test_union_by_name_aligns_columns(spark):
    a = spark.createDataFrame([(1, 2)], "a int, b int")
    b = spark.createDataFrame([(3, 4, 5)], "b int, a int, c int")
    rows = sorted(tuple(r) for r in union_by_name([a, b]).collect())
    assert rows == [(1, 2, None), (4, 3, 5)]
