"""Grouping of spelling variants: words one typing error apart, each led to the commonest form.

Words with an error between them still agree in their first or their last half, so the vocabulary is dealt
to shards by either half and only words of one shard are compared. Inside a task a bit-sliced index holds,
for every position and letter, the set of words with that letter there, one bit a word. A word is looked up
letter by letter: four bitsets say which words have matched without an error, with a replaced letter, with a
letter too many and with one too few, and each letter advances all of them, 64 words at a time.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.session import checkpoint_dir

MIN_LENGTH, MIN_COUNT = 5, 3
LEAD = 2                  # a form is at least so many times as frequent as its variant
COUNTED = 500_000         # different words a task counts before it hands them on
SHARD_WORDS = 8192        # words of a shard that are indexed together; larger shards are split
TASK_WORDS = 50_000       # rough number of words looked up by one task at a time
LOOKUPS = 200_000         # sets of 64 words that are advanced together
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")  # a to z and U+00C0 to U+00FF in UTF-8


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each run of letters (A to Z in lower case, and U+00C0 to U+00FF) occurs in all texts."""
    def rows(counts):
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(LETTERS.findall((text or b"").lower()))
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Index:
    """Bitsets of the indexed words by position and letter, and by length."""

    def __init__(self, letters: np.ndarray, sizes: np.ndarray):
        slot, bit = np.arange(len(sizes)) // 64, np.uint64(1) << (np.arange(len(sizes)) % 64).astype(np.uint64)
        self.at = np.zeros((letters.shape[1], letters.max(initial=0) + 1, len(sizes) // 64 + 1), np.uint64)
        for place in range(letters.shape[1]):
            np.bitwise_or.at(self.at[place], (letters[:, place], slot), bit)
        self.of_size = np.zeros((letters.shape[1] + 2, self.at.shape[2]), np.uint64)
        np.bitwise_or.at(self.of_size, (sizes, slot), bit)

    def near(self, words: np.ndarray, slots: np.ndarray, among: np.ndarray, size: int, half: int, same_size: bool):
        """Which words `among` those of each slot are one error from a word, and which share its first `half` letters.

        With `same_size` the words found are as long or one letter longer, otherwise one letter shorter.
        """
        exact, replaced, longer, shorter = among, np.zeros_like(among), np.zeros_like(among), np.zeros_like(among)
        if same_size:
            longer = exact  # the additional letter may be the first
        for i in range(size):
            letter = words[:, i]
            same = self.at[i, letter, slots]
            if same_size:
                replaced = replaced & same | exact & ~same
                longer = longer & self.at[i + 1, letter, slots] | exact & same
            else:
                shorter = (shorter & self.at[i - 1, letter, slots] if i else shorter) | exact
            exact = exact & same
            if i + 1 == half:
                head = exact
        if same_size:
            return replaced & self.of_size[size, slots] | longer & self.of_size[size + 1, slots], head
        return shorter & self.of_size[size - 1, slots], head


def near_words(table: pa.Table) -> pa.Table:
    """For each word of a part of the shards: how many near words it has there, and the commonest of them."""
    table = table.sort_by([("shard", "ascending"), ("block", "ascending")])
    words, n = table.column("word").to_pylist(), table.column("n").to_numpy()
    sizes, shorter = table.column("size").to_numpy(), table.column("shorter").to_numpy()
    shard, block = table.column("shard").to_numpy(), table.column("block").to_numpy()
    width = int(sizes.max()) + 2
    points = np.array(words, f"U{width}").view(np.uint32).reshape(-1, width)
    known, letters = np.unique(points, return_inverse=True)  # 0 ends a word and is letter 0
    letters = letters.reshape(points.shape)

    indexed = np.flatnonzero(table.column("own").to_numpy() == block)
    index = Index(letters[indexed], sizes[indexed])
    new = np.flatnonzero(np.r_[True, (shard[1:] != shard[:-1]) | (block[1:] != block[:-1])])
    part = np.repeat(np.arange(len(new)), np.diff(np.r_[new, len(words)]))
    low, high = np.searchsorted(part[indexed], part, "left"), np.searchsorted(part[indexed], part, "right")

    rank = np.empty(len(indexed), np.int64)
    rank[np.lexsort((np.array(words)[indexed], -n[indexed]))] = np.arange(len(indexed))
    by_rank = np.argsort(rank)
    count, best = np.zeros(len(words), np.int64), np.full(len(words), len(indexed))
    for size, least in np.unique(np.stack([sizes, shorter]), axis=1).T.tolist():
        chosen = np.flatnonzero((sizes == size) & (shorter == least) & (high > low))
        spans = (high[chosen] - 1) // 64 - low[chosen] // 64 + 1
        for some in np.split(chosen, np.flatnonzero(np.diff(np.cumsum(spans) // LOOKUPS)) + 1):
            spans = (high[some] - 1) // 64 - low[some] // 64 + 1
            rows = np.repeat(some, spans)
            slots = np.repeat(low[some] // 64 - np.cumsum(spans) + spans, spans) + np.arange(len(rows))
            start, stop = (low[rows] - slots * 64).clip(0), (high[rows] - slots * 64).clip(max=64)
            among = (np.uint64(2**64 - 1) >> (64 - stop + start).astype(np.uint64)) << start.astype(np.uint64)
            found, head = index.near(letters[rows], slots, among, size, least // 2, size == least)
            # Words that share the first half are found by it, others by the second half.
            found &= np.where(shard[rows] & 1 == 0, head, ~head)
            hit = np.flatnonzero(found)
            row, bit = np.nonzero(np.unpackbits(found[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            np.add.at(count, rows[hit[row]], 1)
            np.minimum.at(best, rows[hit[row]], rank[slots[hit[row]] * 64 + bit])
    rows = np.flatnonzero(count)
    forms = indexed[by_rank[best[rows]]]
    return pa.table({"word": table.column("word").take(pa.array(rows)), "n_near": count[rows],
                     "form": table.column("word").take(pa.array(forms)), "form_n": n[forms]})


def _shards(words: DataFrame) -> DataFrame:
    """Each word once per shard it may have near words in; shards with a single word are left out.

    A shard holds the words of two neighbouring lengths that agree in the first half (even numbers) or the second
    (odd ones) of the shorter. In a split shard every word is indexed in its own block and looked up in all.
    """
    size, half = F.length("word"), F.floor(F.col("shorter") / 2).cast("int")
    halves = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.left("word", half).alias("key")),
                               F.struct(F.lit(1).alias("side"), F.right("word", F.col("shorter") - half).alias("key"))))
    placed = (words.select("word", "n", size.alias("size"), F.explode(F.array(size - 1, size)).alias("shorter"))
              .select("*", halves.alias("at"))
              .select("word", "n", "size", "shorter", (F.shiftleft(F.xxhash64("shorter", "at.key"), 1) + F.col("at.side")).alias("shard")))
    counts = placed.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_WORDS).alias("blocks"), F.count("*").alias("held")).where("held > 1")
    return (placed.join(counts.drop("held"), "shard").withColumn("own", F.pmod(F.xxhash64("word"), "blocks"))
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).drop("blocks"))


def spelling_variants(counts: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Return word, `form`, `root`, `n`, `n_near` and `form_n` for the words of a table (word, n).

    Words are near if one inserted, deleted or replaced character makes them equal. A word's form is the most
    frequent word near it (the smallest of several), if it occurs at least `LEAD` times as often; its root is
    what following forms leads to, or the word itself. `form` and `form_n` are null without a form.
    Words that are shorter, rarer or null are left out; rows that repeat a word are added up.
    """
    checkpoint_dir(counts.sparkSession)
    words = (counts.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= min_count).checkpoint())
    size, most = words.agg(F.count("*"), F.max("n")).first()
    tasks = F.pmod(F.xxhash64("shard", "block"), F.lit(4 * size // TASK_WORDS + 1))
    found = (_shards(words).groupBy(tasks.alias("task")).applyInArrow(near_words, "word string, n_near bigint, form string, form_n bigint")
             .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")))
    leads = -F.col("best.n") >= LEAD * F.col("n")
    joined = words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.form")).alias("form"),
        F.when(leads, -F.col("best.n")).alias("form_n")).checkpoint()
    # Counts at least double from form to form, and the length of the known path with every round.
    roots = joined.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(math.log2(most or 1), 1)))):
        roots = (roots.join(roots.toDF("root", "next"), "root", "left")
                 .select("word", F.coalesce("next", "root").alias("root")).checkpoint())
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
