"""Passage removal against a plain search for windows that start earlier."""

import random
import re

import pytest

from rackhouse.llm import repeated_passages


def plain(docs, window):
    """(words, words left) per document, by looking up the words of every window in document order."""
    seen, found = set(), {}
    for doc, text in sorted(docs.items()):
        words = [w for w in re.split("[ \t-\r]+", text or "") if w]
        gone = [False] * len(words)
        for start in range(len(words) - window + 1):
            run = tuple(words[start:start + window])
            if run in seen:
                gone[start:start + window] = [True] * window
            seen.add(run)
        found[doc] = len(words), " ".join(w for w, g in zip(words, gone) if not g)
    return found


@pytest.mark.parametrize("block", [8 << 20, 3000])
def test_passages_match_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block)
    draw = random.Random(4)
    words = lambda n: [draw.choice(["é", "a", "b"]) + str(draw.randrange(10**6)) for _ in range(n)]
    passages = [words(n) for n in (8, 20, 21, 55, 300)]
    docs = {}
    for doc in range(0, 600, 3):
        parts = [words(draw.randrange(40)), draw.choice(passages), words(draw.randrange(40)), draw.choice(passages) * draw.randint(1, 2)]
        docs[doc] = draw.choice([" ", "\n", "\t \x0b"]).join(w for part in parts for w in part)
    docs |= {-5: docs[9], 1: None, 2: "", 4: "same " * 60, 5: " \x85 a b ", 10**12: docs[30]}
    rows = [(doc, text, "n") for doc, text in docs.items()]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    got = {r["doc_id"]: (r["n_words"], r["kept"]) for r in repeated_passages.remove_repeated_passages(table).collect()}
    assert got == plain(docs, 20)
    assert got[10**12][1] == "" and got[4] == (60, "same")


def test_rows_without_ids_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (3, text), (3, text), (None, "short"), (None, None)]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in found.collect())
    assert got == [(0, 0, 0), (0, 1, 0), (0, 30, 30), (3, 30, 0), (3, 30, 0)]
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
