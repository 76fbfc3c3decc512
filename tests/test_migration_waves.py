"""Migration waves: the promised laws and the reported cuts, recomputed in plain Python on random uses."""

import collections
import random

import pytest

from rackhouse.plans import estate


@pytest.mark.parametrize("most", [6, 1000])
def test_waves_keep_their_laws(spark, most):
    draw = random.Random(11)
    teams = [[f"A{t}{i}" for i in range(9)] for t in range(8)]
    vms = [" ".join(draw.sample(draw.choice(teams), draw.randint(1, 3))) for _ in range(300)]
    vms += [f"{draw.choice(teams[0])} {draw.choice(team)}" for team in teams for _ in range(3)] + ["lone", "lone", None, " ", "x y", "y z"]
    nas = [(f"/p{i}", draw.choice(teams[i % 8])) for i in range(40) for _ in range(draw.randint(1, 4))] + [(None, "lone"), (None, "x"), ("/p0", None)]
    san = [("everything", name) for name in teams[1] + teams[2]] * 2
    tables = (spark.createDataFrame([(v,) for v in vms], "`App ID` string"), spark.createDataFrame(nas, "Path string, `APP-ID` string"),
              spark.createDataFrame(san, "StorageGroupName string, `APP -ID` string"))
    groups = estate.application_move_groups(*tables)
    rows = estate.migration_waves(groups, estate.ids_together(*tables), most).collect()

    items = [set((v or "").split()) for v in vms]
    for things in (nas, san):
        held = collections.defaultdict(set)
        for thing, name in things:
            if thing and name:
                held[thing].add(name)
        items += held.values()
    together = collections.Counter((a, b) for ids in items for a in ids for b in ids if a != b)
    wave = {r["app_id"]: r["wave_id"] for r in rows}
    members = collections.defaultdict(set)
    for name, at in wave.items():
        members[at].add(name)
    assert len(rows) == len(wave) == 76 and {(r["app_id"], r["group_id"]) for r in rows} == {(r["app_id"], r["group_id"]) for r in groups.collect()}
    group = {r["wave_id"]: r["group_id"] for r in rows}
    for r in rows:
        name, own = r["app_id"], members[r["wave_id"]]
        pull = {at: sum(together[name, other] for other in ids) for at, ids in members.items()}
        assert group[r["wave_id"]] == r["group_id"] and r["wave_id"] == min(own) and r["wave_size"] == len(own) <= most
        assert r["shared"] == sum(pull.values()) and r["shared_cut"] == r["shared"] - pull[r["wave_id"]]
        assert all(pull[at] <= pull[r["wave_id"]] for at, ids in members.items() if len(ids) < most and group[at] == r["group_id"])
    sizes = collections.defaultdict(list)
    for at, ids in members.items():
        sizes[group[at]].append(len(ids))
    assert all(sum(sorted(found)[:2]) > most for found in sizes.values() if len(found) > 1)
    assert (max(map(len, sizes.values())) > 1) == (most == 6)


def test_no_applications_give_no_waves(spark):
    groups = spark.createDataFrame([], "app_id string, group_id string, group_size bigint")
    assert estate.migration_waves(groups, spark.createDataFrame([], "ids array<string>, items bigint")).count() == 0
