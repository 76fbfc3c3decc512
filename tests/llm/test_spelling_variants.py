"""Spelling variants against a comparison of all words."""

import collections
import random
import re

import pytest

from rackhouse.llm import spelling_variants as variants


def errors(a, b):
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(counts):
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if errors(w, word)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        found[word] = (form if form and counts[form] >= 2 * n else None, len(near))
    rows = set()
    for word, (form, near) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows.add((word, form, root, counts[word], near, counts[form] if form else None))
    return rows


@pytest.mark.parametrize("shard_words, task_words", [(8192, 50_000), (40, 200)])
def test_variants_match_a_comparison_of_all_words(spark, monkeypatch, shard_words, task_words):
    monkeypatch.setattr(variants, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(variants, "TASK_WORDS", task_words)
    draw = random.Random(3)
    words = {"".join(draw.choice("abéÀ") for _ in range(draw.randint(4, 8))) for _ in range(900)} | {"aaaaa", "aaaaaa", "aaaaaaa"}
    counts = {w: int(draw.paretovariate(0.7)) + draw.randint(1, 3) for w in sorted(words)}
    rows = [*counts.items(), (None, 9), ("split", 1), ("split", 2)]
    got = variants.spelling_variants(spark.createDataFrame(rows, "word string, n bigint")).collect()
    expected = plain({**counts, "split": 3})
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert any(r["form"] and r["root"] != r["form"] for r in got)


def test_words_are_runs_of_letters(spark):
    texts = ["The CAFÉ, the café-bar x2y", None, "", "Émile×÷ Āthe ÿ" * 3, "naïve " * 50]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    expected = collections.Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {r["word"]: r["n"] for r in variants.word_counts(docs).collect()} == expected
    assert variants.spelling_variants(variants.word_counts(docs.where("false"))).count() == 0
