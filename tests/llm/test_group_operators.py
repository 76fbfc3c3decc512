"""Duplicate, neighbour and revisit operators against brute force on small tables with odd rows."""

import datetime as dt
import uuid
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from rackhouse.llm.nearest_neighbours import nearest
from rackhouse.llm.revisits import resolve_revisits
from rackhouse.llm.vector_duplicates import duplicate_vectors
from rackhouse.operators.components import connected_components


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 300)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 160)}, 300: 300}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_components_never_pass_through_the_driver(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)], "a bigint, b bigint")
    found = connected_components(links)
    assert len(found.collect()) == 60
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_components_work_out_their_links_once(spark, scratch):
    def logged(batches):
        for batch in batches:
            Path(scratch, str(uuid.uuid4())).write_text("x" * len(batch))
            yield batch

    links = spark.createDataFrame([(1, 2), (2, 3), (5, 5)], "a bigint, b bigint")
    assert connected_components(links.mapInArrow(logged, links.schema)).count() == 4
    assert sum(len(path.read_text()) for path in Path(scratch).iterdir()) == 3


def test_components_of_small_graphs_leave_few_files(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    kept = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(kept.glob("rdd-*"))
    found = connected_components(session.createDataFrame([(i, i + 1) for i in range(1, 9)], "a bigint, b bigint"))
    assert {r["component"] for r in found.collect()} == {1}
    # The given links are kept as they come; the steps that follow take no more tasks than there are cores.
    steps = [len(list(folder.glob("part-*"))) for folder in set(kept.glob("rdd-*")) - before]
    assert sorted(steps)[-2] <= spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors, copies, close copies, and vectors that cannot be compared."""
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(600, 32))
    rows[100:150] = rows[0]
    rows[150:200] = rows[1] + draw.normal(size=(50, 32)) * 0.08
    listed = [(i, r.tolist(), i % 3 if i < 500 else None) for i, r in enumerate(rows)]
    listed += [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [None] * 32, 1)]
    return rows, spark.createDataFrame(listed, "vec_id bigint, embedding array<double>, label int")


def test_vector_duplicates_match_all_pairs(vectors):
    rows, table = vectors
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    labels = np.array([i % 3 if i < 500 else -1 for i in range(600)])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(linked, False)
    group = np.arange(600)
    for _ in range(20):
        group = np.minimum(group, np.where(linked, group, 10**6).min(axis=1))
    got = {r["vec_id"]: r for r in duplicate_vectors(table).collect()}
    assert len(got) == 604 and linked.any()
    assert all((got[i]["n_links"], got[i]["component_id"]) == (linked[i].sum(), group[i]) for i in range(600))
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(900, 904))


def test_neighbours_reach_the_recall_wanted(vectors):
    rows, table = vectors
    got = nearest(table, table.where("vec_id % 20 = 0")).collect()
    hits = 0
    for query in range(0, 600, 20):
        distance = np.sqrt(((rows - rows[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        mine = sorted((r["rank"], r["id"], r["score"]) for r in got if r["query_id"] == query)
        assert [r[0] for r in mine] == list(range(1, 11))
        assert all(score == pytest.approx(distance[i]) for _, i, score in mine)
        hits += len({i for _, i, _ in mine} & set(np.lexsort((np.arange(600), distance))[:10].tolist()))
    assert hits >= 0.9 * 300 and {r["query_id"] for r in got} == set(range(0, 600, 20))
    assert nearest(table.where("vec_id < 3"), table.where("vec_id = 0")).count() == 2
    assert nearest(table.where("false"), table).count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_isolated_vectors_get_their_neighbours_too(spark, parts):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(12, 32)) * 4
    rows = np.concatenate([centres[i % 12] + draw.normal(size=32) * 0.1 for i in range(4000)]).reshape(-1, 32)
    rows[::400] = draw.normal(size=(10, 32)) * 9  # far from every cluster
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id bigint, embedding array<double>").repartition(parts)
    got, hits = nearest(table, table.where("vec_id % 200 = 0")).collect(), 0
    for query in range(0, 4000, 200):
        distance = np.sqrt(((rows - rows[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        mine = [r["id"] for r in got if r["query_id"] == query]
        assert len(mine) == 10
        hits += len(set(mine) & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 200


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [
        (1, "response", "http://a.org/x", day(1), 200, {"ETag": "1", "Content-Type": "text/html"}, "p"),
        (2, "response", "https://www.A.org:443/x/", day(3), 200, {"ETag": "2", "Date": "old"}, "q"),
        (3, "response", "http://a.org/x", day(4), 500, {}, None),
        (4, "revisit", "http://a.org/x#top", day(5), 304, {"etag": 'W/2', "DATE": "new", "Server": "s"}, None),
        (5, "revisit", "http://a.org/x", day(2), 304, {}, "p"),
        (6, "revisit", "http://a.org/x", day(6), 304, {"ETag": "9"}, None),
        (7, "revisit", "http://b.org/", day(6), 304, None, None),
        (8, "revisit", None, day(6), 304, {}, None), (9, "revisit", "http://a.org/x", None, 304, {}, None)]
    records = spark.createDataFrame(rows, "record_id bigint, kind string, url string, captured_at timestamp, status int, headers map<string,string>, digest string")
    got = {r["record_id"]: r for r in resolve_revisits(records.withColumn("target", F.lit("extra"))).collect()}
    assert {i: (r["response_id"], r["outcome"]) for i, r in got.items()} == {
        4: (2, "resolved"), 5: (1, "resolved"), 6: (None, "validator_mismatch"), 7: (None, "no_response"), 8: (None, "no_response"), 9: (None, "no_response")}
    assert got[4]["headers"] == {"etag": "W/2", "date": "new"}
    assert resolve_revisits(records.where("false")).count() == 0
