"""Cheapest repair of conversations whose turns are missing, repeated, empty, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an assistant's
turn. Every way to edit a conversation into a sound one is a path through a lattice: a node is the number of
turns read and the role given out last, an arc is one edit with its integer cost. The auction algorithm finds
the cheapest: a path is extended to the best next node while its price allows, and shortened when a price
has to rise. The final prices show which arcs lie on a cheapest path, and of those the alphabetically
smallest edits are followed.

Turns stream through the tasks in order. What is held of a conversation is its edits and a digest of every
turn, never its texts.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials that may come after the last one given out
LAST = tuple(FOLLOWS)
LEGAL = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\v\f\r"
REPORT = {**dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), "bigint"), "audit": "string"}


def edits(turns: str, node: int) -> list[tuple[str, int, int]]:
    """Arcs (edit, cost, next node) out of a node; `turns` has one letter per turn.

    A letter is the initial of a role that may be kept, in upper case if the text is cut off; `-` is a turn
    that must go, `?` and `!` are whole and cut-off turns of any other role. Node -1 is the end.
    """
    read, last = divmod(node, 4)
    follows = FOLLOWS[LAST[last]]
    given = LAST.index(follows[-1])  # of the roles that may follow, the one an edit can set
    arcs = [(INSERT, COSTS[INSERT], 4 * read + given)]
    if read == len(turns):
        return [("", 0, -1), *arcs] if LAST[last] in ("", "a") else arcs
    turn = turns[read]
    arcs.append((DELETE, COSTS[DELETE], node + 4))
    if turn != "-":
        more = TRUNCATED_COST if turn in "SUA!" else 0
        arcs.append((REROLE, COSTS[REROLE] + more, 4 * (read + 1) + given))
        if turn.lower() in follows:
            arcs.append((KEEP, COSTS[KEEP] + more, 4 * (read + 1) + LAST.index(turn.lower())))
    return arcs


def lattice_prices(turns: str) -> list[int]:
    """Cost of the cheapest way from every node to the end, by auction; the end's own price comes last.

    Paths start from the last nodes first, so that each soon meets one whose price is final.
    """
    nodes = 4 * (len(turns) + 1)
    prices, final = [0] * (nodes + 1), bytearray(nodes + 1)
    final[-1] = True
    for start in range(nodes - 1, -1, -1):
        path = [start]
        while not final[path[-1]]:
            node = path[-1]
            bid, best = min((cost + prices[target], target) for _, cost, target in edits(turns, node))
            if prices[node] == bid:
                path.append(best)
            else:
                prices[node] = bid
                if len(path) > 1:
                    path.pop()
        for node in path:
            final[node] = True
    return prices


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of several, the edits that come first in ASCII order."""
    prices, node, found = lattice_prices(turns), 0, []
    while node != -1:
        edit, node = min((edit, target) for edit, cost, target in edits(turns, node) if prices[node] == cost + prices[target])
        found.append(edit)
    return prices[0], "".join(found)


_of_short = lru_cache(100_000)(cheapest_edits)


def _inspect(key, turns) -> tuple:
    """The report on one conversation from its (turn, role, text) in order."""
    seen, letters, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal, before, numbers, low, high = 0, None, 0, None, None
    for turn, role, text in turns:
        if turn is not None and turn != high:
            low, high, numbers = turn if low is None else low, turn, numbers + 1
        initial, ends = role[:1], text.rstrip(SPACE)[-1:]
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = "blank" if not ends else "duplicate" if digest in seen else "truncated" if ends not in ".!?" else None
        seen.add(digest)
        if fault:
            faults[fault] += 1
        letter = initial if initial and initial in "sua" else "?"
        letters.append("-" if fault in ("blank", "duplicate") else letter if not fault else "!" if letter == "?" else letter.upper())
        illegal += before is not None and before + initial not in LEGAL
        before = initial
    letters = "".join(letters)
    cost, audit = (_of_short if len(letters) <= 40 else cheapest_edits)(letters)
    return key, 0 if low is None else high - low + 1 - numbers, *faults.values(), illegal, cost, audit


def _apply(audit: str, turns):
    """The (role, text) of a repaired conversation."""
    turns, last = iter(turns), ""
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)[1:]
        if edit != DELETE:
            role = role if edit == KEEP else ROLES[FOLLOWS[last][-1]]
            last = role[:1]
            yield role, text


def _streamed(rows: DataFrame, function, kinds: dict[str, str]) -> DataFrame:
    """Run `function(conversation, its other cells row by row)` over sorted rows; it yields rows of the key and `kinds`."""
    key = rows.schema.fields[0]
    types = {"bigint": pa.int64(), "string": pa.string()}

    def run(batches):
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field(0), *[pa.field(name, types[kind]) for name, kind in kinds.items()]])
        cells = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in chain([first], batches))
        found = chain.from_iterable(function(name, (row[1:] for row in group)) for name, group in groupby(cells, lambda row: row[0]))
        while held := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    return rows.mapInArrow(run, ", ".join([f"`{key.name}` {key.dataType.simpleString()}", *[f"{n} {k}" for n, k in kinds.items()]]))


def _in_order(rows: DataFrame, conv_col: str) -> DataFrame:
    return rows.repartition(conv_col).sortWithinPartitions(*[F.asc_nulls_first(c) for c in rows.columns])


def _turns(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    return rows.select(conv_col, F.col(turn_col).cast("bigint").alias("_turn"), role.alias("_role"), text.alias("_text"))


def inspect_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                          text_col: str = "text") -> DataFrame:
    """Return one row per conversation: its faults, the cost of its cheapest repair and the edits of that repair.

    `gaps` counts turn numbers missing between the first and the last. A turn is `blank`, else `duplicate` (role
    and text seen earlier), else `truncated` (its last visible character does not end a sentence), or sound.
    `illegal` counts neighbouring turns whose roles may not follow each other. `audit` has a letter for each
    edit: K keeps a turn, R gives it the role of a user or an assistant, D deletes it and I inserts an empty one.

    Turns without a number come first; turns with equal numbers are ordered by role and text. A null role or
    text counts as one space. Rows without a conversation form one of their own. An empty table gives no rows.
    """
    turns = _in_order(_turns(rows, conv_col, turn_col, role_col, text_col), conv_col)
    return _streamed(turns, lambda key, cells: [_inspect(key, cells)], REPORT)


def _with_reports(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The turns of every conversation, each led by a row with its report."""
    reports = inspect_conversations(rows, *columns).withColumnsRenamed({name: f"_{name}" for name in REPORT})
    turns = _turns(rows, *columns).withColumn("_after", F.lit(1))
    every = reports.withColumn("_after", F.lit(0)).unionByName(turns, allowMissingColumns=True)
    return _in_order(every.select(columns[0], "_after", "_turn", "_role", "_text", *[f"_{name}" for name in REPORT]), columns[0])


def repaired_turns(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """Return the repaired conversations: conversation, `place` (from 0), `role` and `text` of every turn."""
    def repair(key, cells):
        audit = next(cells)[-1]
        return ((key, place, role, text) for place, (role, text) in enumerate(_apply(audit, (row[1:4] for row in cells))))

    return _streamed(_with_reports(rows, (conv_col, turn_col, role_col, text_col)), repair,
                     {"place": "bigint", "role": "string", "text": "string"})


def repair_reports(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """The reports of `inspect_conversations` with the SHA-256 of the repaired turns, as lines `role:text`."""
    def digest(key, cells):
        report = next(cells)[4:]
        found, mark = hashlib.sha256(), ""
        for role, text in _apply(report[-1], (row[1:4] for row in cells)):
            found.update(f"{mark}{role}:{text}".encode("utf-8", "surrogatepass"))
            mark = "\n"
        return [(key, *report, found.hexdigest())]

    return _streamed(_with_reports(rows, (conv_col, turn_col, role_col, text_col)), digest, {**REPORT, "repaired_sha256": "string"})
