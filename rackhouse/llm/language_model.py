"""Language-model scoring from a log-frequency Bloom filter of quantised word-pair counts.

One pass over the training texts counts words and word pairs. Both are dealt by hash into as many parts as
the texts need. A part keeps exact word counts and a Bloom filter, in which every pair is entered once for
each power of two that its count reaches, so that repeated membership probes recover the quantised count.

Texts to score are also read once. Each task turns a few megabytes of them into word numbers and asks every
part for the words and pairs it holds, each only once. The answers come back to the numbered texts, which
are then scored. No part, chunk or answer grows with the corpus, and nothing of it passes the driver.

The probability of a word after another is (pair + weight * plain) / (before + weight): `pair` is the pair's
count from the filter, `before` that of the first word, `plain` the word's add-one probability, and `weight`
grows a little more slowly than `before`. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.llm.mixing import mix
from rackhouse.session import checkpoint_dir

PART_BYTES = 2 << 20    # training text for which another part is added
FEWEST_PARTS = 128
CHUNK_BYTES = 16 << 20  # text that a task numbers together; a longer text is a chunk of its own
ROWS_AT_A_TIME = 500    # texts that are Python objects at once
CHUNKS_IN_FILE = 4
ENTRY_BITS = 20         # bits of the filter for each level that a pair reaches
LEAST_BYTES = 256       # of a filter, as probes into a tiny one would often meet
PROBES = 8
PRIOR, SPREAD = 2, 0.9  # weight of the plain word probability: PRIOR * occurrences of the word before ** SPREAD
END = b" "              # closes every text; no word holds a space


def stored(frame: DataFrame) -> DataFrame:
    """The rows written to the checkpoint folder, compressed, and read again."""
    path = f"{checkpoint_dir(frame.sparkSession)}/word-pairs-{uuid.uuid4()}"
    frame.write.option("compression", "zstd").option("maxRecordsPerFile", CHUNKS_IN_FILE * FEWEST_PARTS).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class _WordNumbers(dict):
    """Numbers words from 0 in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def chunks(batches, column: int = 0) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of whole rows: (slices of the batches, hash of each distinct word, word number of each token, tokens per row).

    Words stand between ASCII white space, with A-Z in lower case; an end mark follows the last one. A null
    text has only that mark.
    """
    def closed():
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
        return rows, hashes, np.concatenate(tokens), np.array(sizes)

    rows, tokens, sizes, held, numbers = [], [], [], 0, _WordNumbers()
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
            part, first = batch.slice(at, ROWS_AT_A_TIME), 0
            for row, text in enumerate(part.column(column)):
                words = (text.as_py() or b"").lower().split()
                words.append(END)
                tokens.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                sizes.append(len(words))
                held += 1 + len(text.as_buffer() or b"")
                if held >= CHUNK_BYTES:
                    rows.append(part.slice(first, row + 1 - first))
                    yield closed()
                    rows, tokens, sizes, held, numbers, first = [], [], [], 0, _WordNumbers(), row + 1
            if first < part.num_rows:
                rows.append(part.slice(first))
    if rows:
        yield closed()


def pair_keys(hashes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A 64-bit key for each token and the one before it; an end mark stands before every text."""
    return mix(mix(hashes)[np.roll(tokens, 1)] + hashes[tokens])  # the last token of a chunk is an end mark


def borders(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part starts among sorted keys, then their number.

    The upper half of a key tells its part. The lower half is enough to tell pairs apart there: a part holds
    less than one in 10,000 of its values.
    """
    return np.searchsorted((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1).astype(np.uint64))


def cut(values: np.ndarray, at: np.ndarray) -> pa.Array:
    """The bytes of `values` between every two neighbours in `at`, as one binary value each."""
    width = values.nbytes // max(len(values), 1)
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer((at * width).astype(np.int32)), pa.py_buffer(values.tobytes())])


def joined(column, kind) -> np.ndarray:
    """All binary values of a column as one array of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def packed(tokens: np.ndarray) -> bytes:
    """Word numbers, compressed: all lowest bytes, then all second ones and so on."""
    return pa.compress(tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: pa.Scalar, n_tokens: pa.Scalar) -> np.ndarray:
    """The word numbers that `packed` compressed."""
    planes = np.frombuffer(pa.decompress(data.as_buffer(), 4 * n_tokens.as_py(), "zstd"), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.int32).ravel()


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of each one's counts."""
    order = np.argsort(keys)
    keys, first = np.unique(keys[order], return_index=True)
    return keys, np.add.reduceat(counts[order], first) if len(keys) else counts


def quantised(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 from 2, 3 from 4, and so on."""
    return 1 + np.floor(np.log2(counts)).astype(np.int64)


def restored(levels: np.ndarray) -> np.ndarray:
    """The count that stands for each level: the geometric middle of its whole numbers, and 0 for level 0."""
    low = 2.0 ** (levels - 1)
    return np.where(levels > 0, np.sqrt(low * np.maximum(2 * low - 1, low)), 0.0)


def bit_places(keys: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """The bits, in a filter of `size` bits, that stand for `key reached level`."""
    one, two = mix(keys, 2 * level), mix(keys, 2 * level + 1) | np.uint64(1)
    for i in range(PROBES):
        yield (((one + np.uint64(i) * two) >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


def filter_of(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A Bloom filter (bytes) that holds each key once for every level up to its own."""
    bits = np.zeros(8 * (LEAST_BYTES + ENTRY_BITS * int(levels.sum()) // 8), bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for places in bit_places(keys[levels >= level], level, len(bits)):
            bits[places] = True
    return np.packbits(bits, bitorder="little")


def filter_levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Level of each key by membership probes: the last level up to which all its bits are set."""
    levels, alive, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
    while len(alive) and level < 64:
        level += 1
        held = np.ones(len(alive), bool)
        for at in bit_places(keys[alive], level, 8 * len(bits)):
            held &= (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        alive = alive[held]
        levels[alive] = level
    return levels


@dataclass
class WordPairModel:
    """Corpus counts for scoring. `built` has a row for each part: its words, their counts and its filter."""

    built: DataFrame
    parts: int
    tokens: int
    distinct: int

    @property
    def unit(self) -> int:
        """Denominator of the add-one word probability."""
        return self.tokens + self.distinct + 1


def learn(texts: DataFrame) -> WordPairModel:
    """Count a table with one text column and build the filter. No rows give a model without words."""
    texts = texts.select(F.col(texts.columns[0]).cast("binary").alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(FEWEST_PARTS, -(-size // PART_BYTES))

    def count(batches):
        for _, hashes, tokens, _ in chunks(batches):
            order = np.argsort(hashes)
            pairs, n = np.unique(pair_keys(hashes, tokens), return_counts=True)
            of_words, of_pairs = borders(hashes[order], parts), borders(pairs, parts)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(parts)), cut(hashes[order], of_words), cut(np.bincount(tokens)[order].astype(np.uint32), of_words),
                cut(pairs.astype(np.uint32), of_pairs), cut(n.astype(np.uint32), of_pairs)], names=["part", "words", "n", "pairs", "pair_n"])

    def build(key, group):
        words, n = summed(joined(group["words"], np.uint64), joined(group["n"], np.uint32).astype(np.int64))
        pairs, pair_n = summed(joined(group["pairs"], np.uint32), joined(group["pair_n"], np.uint32).astype(np.int64))
        return pa.table({"part": [key[0].as_py()], "words": [words.tobytes()], "n": [n.tobytes()],
                         "bits": [filter_of(pairs, quantised(pair_n)).tobytes()], "tokens": [int(n.sum())], "distinct": [len(words)]})

    built = stored(texts.mapInArrow(count, "part bigint, words binary, n binary, pairs binary, pair_n binary").groupBy("part")
                   .applyInArrow(build, "part bigint, words binary, n binary, bits binary, tokens bigint, distinct bigint"))
    total = built.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tokens", "distinct"))).first()
    return WordPairModel(built, parts, total["tokens"], total["distinct"])


def _numbered(rows: DataFrame) -> DataFrame:
    """A row for each chunk of texts: ids, tokens per text, distinct words and the word number of each token."""
    def number(batches):
        task = TaskContext.get().partitionId() << 32
        for i, (slices, hashes, tokens, sizes) in enumerate(chunks(batches, 1)):
            ids = pa.chunked_array([part.column(0) for part in slices]).combine_chunks()
            yield pa.RecordBatch.from_arrays([
                pa.array([task + i]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([sizes.tobytes()]),
                pa.array([hashes.tobytes()]), pa.array([packed(tokens)]), pa.array([len(tokens)])],
                names=["chunk", "ids", "sizes", "words", "tokens", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return stored(rows.mapInArrow(number, f"chunk bigint, ids array<{kind}>, sizes binary, words binary, tokens binary, n_tokens bigint"))


def _answers(numbered: DataFrame, model: WordPairModel) -> DataFrame:
    """For each chunk and part the counts of the chunk's words and the levels of its pairs, in the order of their keys."""
    parts = model.parts
    # Where more is scored than was learned, several tasks share the questions to a part.
    shares = 1 + (numbered.agg(F.sum("n_tokens")).first()[0] or 0) // max(model.tokens, parts * PART_BYTES // 8)

    def ask(batches):
        for batch in batches:
            for chunk, words, tokens, n_tokens in zip(*batch.columns):
                hashes, tokens = np.frombuffer(words.as_buffer(), np.uint64), unpacked(tokens, n_tokens)
                keys, pairs = np.sort(hashes), np.unique(pair_keys(hashes, tokens))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(parts)), pa.array(np.full(parts, chunk.as_py() % shares)), pa.array(np.full(parts, chunk.as_py())),
                    cut(keys, borders(keys, parts)), cut(pairs.astype(np.uint32), borders(pairs, parts))], names=["part", "share", "chunk", "words", "pairs"])

    def answer(held, asked):
        words, pairs = joined(asked["words"], np.uint64), joined(asked["pairs"], np.uint32)
        counts, levels = np.zeros(len(words), np.int64), np.zeros(len(pairs), np.uint8)
        if held.num_rows:
            known, n = joined(held["words"], np.uint64), joined(held["n"], np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                counts = np.where(known[at] == words, n[at], 0)
            levels = filter_levels(joined(held["bits"], np.uint8), pairs)
        ends = [np.cumsum([0, *map(len, asked[c].to_pylist())]) // width for c, width in (("words", 8), ("pairs", 4))]
        return pa.table([asked["chunk"], asked["part"], cut(counts, ends[0]), cut(levels, ends[1])], names=["chunk", "part", "n", "levels"])

    asked = numbered.select("chunk", "words", "tokens", "n_tokens").mapInArrow(ask, "part bigint, share bigint, chunk bigint, words binary, pairs binary")
    held = model.built.select("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shares - 1).cast("bigint"))).alias("share"), "words", "n", "bits")
    return (held.groupBy("part", "share").cogroup(asked.groupBy("part", "share"))
            .applyInArrow(answer, "chunk bigint, part bigint, n binary, levels binary"))


def score_texts(docs: DataFrame, model: WordPairModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, n_tokens, n_known, base_score and score (log10 probabilities) for each row.

    A null text counts as empty: it still has its end mark. Rows with repeated or null ids are scored
    each on their own; other columns are ignored. An empty table gives no rows.
    """
    numbered, unit = _numbered(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary"))), model.unit

    def score(texts, answers):
        answers = answers.sort_by("part")
        hashes, tokens = joined(texts["words"], np.uint64), unpacked(texts["tokens"][0], texts["n_tokens"][0])
        counts = np.empty(len(hashes))
        counts[np.argsort(hashes)] = joined(answers["n"], np.int64)
        _, place = np.unique(pair_keys(hashes, tokens), return_inverse=True)
        after, before = counts[tokens], counts[np.roll(tokens, 1)]
        pair = np.minimum(restored(np.arange(65))[joined(answers["levels"], np.uint8)][place], np.minimum(after, before))
        plain, weight = (after + 1) / unit, PRIOR * np.maximum(before, 1) ** SPREAD
        sizes = joined(texts["sizes"], np.int64)
        starts = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(a, starts) for a in (
            (after > 0).astype(np.int64), np.log10(plain), np.log10((pair + weight * plain) / (before + weight)))]
        return pa.table([texts["ids"].combine_chunks().flatten(), sizes, *sums], names=[id_col, "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (numbered.groupBy("chunk").cogroup(_answers(numbered, model).groupBy("chunk"))
            .applyInArrow(score, f"`{id_col}` {kind}, n_tokens bigint, n_known bigint, base_score double, score double"))


def in_fold(id_col: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of an id written as text leaves `fold` when divided by `folds`; a null id counts as ''."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % folds == fold


def language_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model learned from six sevenths of them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    model = learn(docs.where(~held_out).select("text"))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
