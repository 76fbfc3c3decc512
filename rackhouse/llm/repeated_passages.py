"""Removal of passages that repeat across documents, or within one, by hashing every window of words.

Documents are dealt to blocks of about `BLOCK_BYTES` of text, each a range of ids, so that blocks are in
document order. A Rabin-Karp hash of every window is counted in Spark: a block sends each different hash
once, packed by bucket, and every bucket answers which of them an earlier block holds too. Windows whose
words start earlier, in the block or before it, merge into the longest intervals, which are cut out.

A window that a third of all documents share is one hash per block, however often it occurs there. Hashes
have 64 bits and are only compared within a bucket, which is chosen by a second hash; with a bucket for
every block, about one window in 10**13 would be taken for another at 100 TB of text.
"""

from __future__ import annotations

from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.llm.mixing import WordHashes, mix

WINDOW_WORDS = 20
BLOCK_BYTES = 8 << 20
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # multipliers of the window hash and of the one that picks its bucket
_word_hash = WordHashes().__getitem__


def window_hashes(words: np.ndarray, window: int, base: int) -> np.ndarray:
    """Rabin-Karp hashes, modulo 2**64, of every run of `window` word hashes."""
    total = np.zeros(max(len(words) - window + 1, 0), np.uint64)
    for i in range(window):
        total = total * np.uint64(base) + words[i:i + len(total)]
    return total


class Block:
    """The different documents of a block in order, their words, and the first place of every window."""

    def __init__(self, table: pa.Table, window: int, buckets: int):
        ids, tags = (table.column(c).to_pylist() for c in ("id", "tag"))
        keys = [(i is None, i or 0, tag) for i, tag in zip(ids, tags)]
        first = dict(zip(reversed(keys), range(len(keys) - 1, -1, -1)))
        place = {key: n for n, key in enumerate(sorted(first))}
        self.document = [place[key] for key in keys]
        texts = table.column("text").take(pa.array([first[key] for key in place], pa.int64())).to_pylist()
        self.words = [(text or b"").split() for text in texts]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        hashed = np.fromiter(map(_word_hash, chain.from_iterable(self.words)), np.int64, self.sizes.sum())
        hashed = mix(hashed.view(np.uint64))
        left = np.repeat(np.cumsum(self.sizes), self.sizes) - np.arange(len(hashed))
        self.starts = np.flatnonzero(left >= window)
        hashes, self.first = np.unique(window_hashes(hashed, window, BASES[0])[self.starts], return_index=True)
        bucket = mix(window_hashes(hashed, window, BASES[1])[self.starts[self.first]]) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        self.first, self.hashes, self.buckets = self.first[order], hashes[order], bucket[order].astype(np.int64)

    def removed(self, held_before: np.ndarray, window: int) -> np.ndarray:
        """Which words lie in a window that starts earlier, in this block or (by hash) in one before it."""
        repeated = np.ones(len(self.starts), bool)
        repeated[self.first] = held_before
        edges = np.zeros(self.sizes.sum() + window + 1, np.int64)
        np.add.at(edges, self.starts[repeated], 1)
        np.add.at(edges, self.starts[repeated] + window, -1)
        return np.cumsum(edges)[:self.sizes.sum()] > 0


def _blocks(source: DataFrame) -> tuple[Column, int]:
    """The block of a row (id, tag), and how many blocks there are; rows without an id follow all others."""
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    bounds = np.array([], np.int64)
    if count > 1:
        shares = [i / count for i in range(1, count)]
        found = source.agg(F.percentile_approx("id", shares, max(10_000, 20 * count))).first()[0]
        bounds = np.unique(np.array(found or [], np.int64))

    @F.arrow_udf("bigint")
    def of_id(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False), side="right"))

    # Without ids, the evenly spread tags serve as an order.
    of_tag = count + F.shiftright((F.shiftright("tag", 32) + 2**31) * count, 32)
    return F.when(F.col("id").isNull(), of_tag).otherwise(of_id(F.coalesce("id", F.lit(0)))), count


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """Return id, `n_words`, `n_removed` and `kept` (the words left, joined by one space) for each row.

    A word is removed if it lies in a run of `window` words that also starts earlier: in a document with a
    smaller id, or further up in the same one. Runs are judged on the input, not on what is left of it.
    Words are separated by ASCII white space and compared exactly. A null text counts as empty, and texts
    shorter than a window stay whole. Rows equal in id and text count as one document and get the same
    result; other rows with equal ids are ordered by a hash of their text, and rows without an id follow all
    others. An empty table gives no rows; other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text")).withColumn("tag", F.xxhash64("text"))
    block, count = _blocks(source)
    placed = source.withColumn("block", block)

    def send(table):
        block = Block(table, window, count)
        used, starts = np.unique(block.buckets, return_index=True)
        stops = [*starts[1:], len(block.hashes)]
        return pa.table({"bucket": pa.array(used, pa.int64()), "block": pa.repeat(table.column("block")[0], len(used)),
                         "hashes": pa.array([block.hashes[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary())})

    def answer(table):
        table = table.sort_by("block")
        parts = [np.frombuffer(part.as_buffer(), np.uint64) for part in table.column("hashes")]
        before = np.ones(sum(map(len, parts)), bool)
        before[np.unique(np.concatenate(parts), return_index=True)[1]] = False
        bits = np.split(before, np.cumsum([len(part) for part in parts])[:-1])
        return pa.table({"bucket": table.column("bucket"), "block": table.column("block"),
                         "size": pa.array([len(b) for b in bits], pa.int64()),
                         "before": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())})

    def cut(table, answers):
        if not len(table):
            return pa.table({"id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()),
                             "n_removed": pa.array([], pa.int64()), "kept": pa.array([], pa.string())})
        block, answers = Block(table, window, count), answers.sort_by("bucket")
        before = [np.unpackbits(np.frombuffer(b.as_buffer(), np.uint8), count=size)
                  for b, size in zip(answers.column("before"), answers.column("size").to_pylist())]
        gone = block.removed(np.concatenate([np.zeros(0, np.uint8), *before]).astype(bool), window)
        stops = np.cumsum(block.sizes)
        texts, removed = [], []
        for words, stop in zip(block.words, stops.tolist()):
            own = gone[stop - len(words):stop]
            removed.append(int(own.sum()))
            texts.append(b" ".join(compress(words, (~own).tolist()) if removed[-1] else words))
        rows = pa.array(block.document, pa.int64())
        return pa.table({"id": table.column("id"), "n_words": pa.array(block.sizes).take(rows), "n_removed": pa.array(removed, pa.int64()).take(rows),
                         "kept": pa.array(texts, pa.binary()).cast(pa.string()).take(rows)})

    answers = (placed.groupBy("block").applyInArrow(send, "bucket bigint, block bigint, hashes binary")
               .groupBy("bucket").applyInArrow(answer, "bucket bigint, block bigint, size bigint, before binary"))
    return (placed.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(cut, "id bigint, n_words bigint, n_removed bigint, kept string")
            .withColumnRenamed("id", id_col))


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and removed words of every document, with a digest of the text that is left."""
    found = remove_repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
