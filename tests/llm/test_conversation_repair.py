"""Conversation repair against a search through all edits of small, made-up conversations."""

import hashlib
import heapq
import itertools
import random
import re

from rackhouse.llm import conversation_repair as repair

SOUND = re.compile("(s?(ua)+)?")


def plain_repair(turns):
    """Cheapest (cost, edits, roles) by trying edits in order of cost, then of their letters."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, done, read, roles = heapq.heappop(queue)
        if read == len(turns) and SOUND.fullmatch(roles):
            return cost, done
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        steps = [("I", 5, 0, "u"), ("I", 5, 0, "a")]
        if read < len(turns):
            role, fault = turns[read]
            steps.append(("D", 2, 1, ""))
            if fault != "gone":
                steps += [(e, c + 5 * (fault == "cut"), 1, r) for e, c, r in (("K", 0, role), ("R", 1, "u"), ("R", 1, "a"))]
        for edit, more, step, role in steps:
            heapq.heappush(queue, (cost + more, done + edit, read + step, roles + role))


def letter(role, fault):
    known = role if role in "sua" else "?"
    return "-" if fault == "gone" else known if fault == "" else "!" if known == "?" else known.upper()


def test_edits_match_a_search_through_all():
    cases = [c for n in range(4) for c in itertools.product(itertools.product("suax", ("", "cut", "gone")), repeat=n)]
    draw = random.Random(6)
    cases = draw.sample(cases, 500) + [[(draw.choice("suuaax"), draw.choice(["", "", "cut", "gone"])) for _ in range(draw.randint(4, 9))] for _ in range(200)]
    for turns in cases:
        assert repair.cheapest_edits("".join(itertools.starmap(letter, turns))) == plain_repair(turns)


def test_long_conversations_are_settled_quickly():
    assert repair.cheapest_edits("ua" * 20_000 + "u") == (2, "K" * 40_000 + "D")


def test_reports_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."), (1, 7, "user", " \n"),
        (2, None, "assistant", "First!"), (2, 5, None, "Told."), (3, 1, "user", None), (None, 2, "user", "Alone and cut"),
        (4, 2, "assistant", "Yes."), (4, 1, "user", "So?")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id bigint, turn int, role string, text string, cost int")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_reports(table).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (4, 1, 1, 0, 1, 4, "KKKDD", sha("system:Be kind.", "user:Hi?", "assistant:Hello.")),
        2: (0, 0, 0, 0, 1, 2, "RR", sha("user:First!", "assistant:Told.")),
        3: (0, 1, 0, 0, 0, 2, "D", sha()), None: (0, 0, 0, 1, 0, 2, "D", sha()),
        4: (0, 0, 0, 0, 0, 0, "KK", sha("user:So?", "assistant:Yes."))}
    turns = sorted(tuple(r) for r in repair.repaired_turns(table).collect())
    assert turns == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
                     (2, 0, "user", "First!"), (2, 1, "assistant", "Told."), (4, 0, "user", "So?"), (4, 1, "assistant", "Yes.")]
    assert repair.repair_reports(table.where("false")).count() == 0
