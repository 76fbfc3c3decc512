"""Best-fit packing of tokenised documents into fixed-length training sequences.

Only the histogram of piece lengths (at most `capacity` numbers) reaches the driver. There a
configuration linear program is solved by multiplicative weights: each step prices the lengths, a
knapsack dynamic program finds the most valuable filling of a sequence, and lengths it covers become
cheaper. The fractional plan is rounded down, and what is left is filled best-fit, longest first. How much
of the plan is used before that is tried in a few steps, as the rest may need short pieces too. The plan says how often each filling is used; every piece then finds its place from its rank among the
pieces of its length, so the pieces themselves never meet in one task.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rackhouse.llm.rows import per_batch
from rackhouse.session import checkpoint_dir

CAPACITY = 2048
GRAIN = 16            # tokens by which the linear program tells lengths apart
STEP = 0.1            # share of the scarcest demand that one pricing step covers
PRICE_RATE = 20.0     # how fast prices fall with coverage
MOST_STEPS = 5000
PLAN_SHARES = (1.0, 0.75, 0.5, 0.25, 0.0)  # of the fractional plan, tried in turn
RANK_SHARDS = 1024    # shares in which the pieces of one length are counted
CACHED_WORDS = 600_000

_WORD_IDS: dict[str, tuple[Tokenizer, dict[str, bytes]]] = {}


def learn_words(words: set[str], tokenizer: Tokenizer, known: dict[str, bytes]) -> None:
    """Add the ids of words to `known`.

    Case makes no difference, and a comma or full stop after letters is a token of its own (not after the
    marks that some letters turn into when normalised), so such forms share the ids of the plain word. The plain words are encoded together, as one text.
    """
    plain_of = {}
    for word in words:
        plain = word.lower() if word.isascii() else word
        tail = plain[-1:] if plain[-1:] in (",", ".") and unicodedata.normalize("NFC", plain[:-1]).lower().isalpha() else ""
        plain_of[word] = (plain[:-1] if tail else plain), tail
    plain = sorted({part for parts in plain_of.values() for part in parts}.difference(known))
    for start in range(0, len(plain), 10_000):
        part = plain[start:start + 10_000]
        encoded = tokenizer.encode(" ".join(part), add_special_tokens=False)
        sizes = np.array([len(word) + 1 for word in part])
        owner = np.searchsorted(np.cumsum(sizes), [begin for begin, _ in encoded.offsets], "right")
        ends = np.searchsorted(owner, np.arange(len(part)), "right") * 4
        data = np.array(encoded.ids, "<u4").tobytes()
        for word, begin, end in zip(part, [0, *ends], ends):
            known[word] = data[begin:end]
    for word, (stem, tail) in plain_of.items():
        known[word] = known[stem] + known[tail]


def word_ids(texts: list[str], vocabulary: str) -> list[bytes]:
    """Ids (little-endian unsigned 32-bit) of each text, for tokenizers that drop white space.

    Such a tokenizer never lets a token span a space or line feed, so each word is encoded once and
    remembered by the worker process.
    """
    if vocabulary not in _WORD_IDS:
        tokenizer = Tokenizer.from_file(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _WORD_IDS[vocabulary] = tokenizer, {"": b""}
    tokenizer, known = _WORD_IDS[vocabulary]
    encoded = []
    for text in texts:
        words = text.replace("\n", " ").split(" ")
        if new := set(words).difference(known):
            if len(known) + len(new) > CACHED_WORDS:
                known.clear()
                new = set(words)
            learn_words(new, tokenizer, known)
        encoded.append(b"".join(map(known.__getitem__, words)))
    return encoded


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each document's ids, ended by `end_id`, into pieces of at most `capacity`.

    A null text counts as empty and gives one piece that holds only `end_id`.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(ids, texts):
        rows, pieces, starts, lengths, sums = [], [], [], [], []
        for row, text in enumerate(texts):
            data = word_ids([text or ""], vocabulary)[0] + end
            for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                part = data[at:at + 4 * capacity]
                rows.append(row), pieces.append(piece), starts.append(at // 4)
                lengths.append(len(part) // 4), sums.append(zlib.crc32(part))
        return [ids.take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))]

    return per_batch(docs.select(id_col, text_col), cut,
                     {"piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint"})


def best_filling(values: np.ndarray) -> Counter:
    """The most valuable multiset of sizes 1, 2, ... that fits in `len(values)`, by dynamic programming."""
    room = len(values)
    total, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for r in range(1, room + 1):
        sums = values[:r] + total[r - 1::-1] if r > 1 else values[:1] + total[:1]
        last[r] = sums.argmax() + 1
        total[r] = sums[last[r] - 1]
    filling = Counter()
    while room and total[room] > 0:
        if values[last[room] - 1] > 0:
            filling[int(last[room])] += 1
        room -= int(last[room])
    return filling


def fractional_fillings(demand: np.ndarray) -> list[tuple[Counter, float]]:
    """Solve the configuration program for `demand[i]` items of size i + 1 in rooms of `len(demand)`.

    Returns fillings with how often to use each, most used first. Every step adds a little of the
    filling that is worth most at the current prices; a size's price falls as its demand is met.
    """
    present, covered, use = demand > 0, np.zeros(len(demand)), Counter()
    needed = np.where(present, demand, 1)
    for _ in range(MOST_STEPS):
        share = covered / needed
        least = share[present].min()
        if least >= 1:
            break
        price = np.where(present, np.exp(-PRICE_RATE * (share - least)) / needed, 0)
        filling = best_filling(price)
        amount = STEP * min(demand[n - 1] / times for n, times in filling.items())
        use[tuple(sorted(filling.items()))] += amount
        for n, times in filling.items():
            covered[n - 1] += amount * times
    scale = max(1.0, float((covered / needed)[present].min()))
    return [(Counter(dict(key)), amount / scale) for key, amount in use.most_common()]


def rounded_plan(left: np.ndarray, fillings: list[tuple[Counter, float]], share: float) -> list[tuple[int, Counter]]:
    """Use up `left[length]` pieces: first by `share` of the fractional `fillings`, then best-fit, longest first.

    A filling of length classes is made concrete with the longest pieces left in each class, and its spare
    room is filled best-fit; it is used only if that leaves no token free.
    """
    left, capacity, plan = left.copy(), len(left) - 1, []

    def fill(classes: Counter, most: int) -> int:
        filling, room = Counter(), capacity
        for size, times in sorted(classes.items(), reverse=True):
            for n in range(min(size * GRAIN, capacity), (size - 1) * GRAIN, -1):
                taken = min(times, int(left[n]), room // n)
                if taken:
                    filling[n], times, room = taken, times - taken, room - taken * n
        lengths = np.flatnonzero(left[:room + 1])
        while room and (fit := np.searchsorted(lengths, room, "right")):
            n = int(lengths[fit - 1])
            taken = min(int(left[n]) - filling[n], room // n)
            if taken:
                filling[n], room = filling[n] + taken, room - taken * n
            lengths = lengths[:fit - 1]
        if room and classes:
            return 0
        times = min([most, *(int(left[n]) // k for n, k in filling.items())])
        for n, k in filling.items():
            left[n] -= times * k
        plan.append((times, filling))
        return times

    for filling, amount in fillings:
        amount = int(amount * share)
        while amount > 0 and (times := fill(filling, amount)):
            amount -= times
    while left.any():
        fill(Counter(), int(left.max()))
    return plan


def filling_plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, Counter]]:
    """How many sequences to fill with which lengths, so that each length is used exactly as often as it occurs.

    The program runs on lengths rounded up to multiples of GRAIN. Of the plans that use more or less of its
    solution, the one with the fewest sequences is returned.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    if not left.any():
        return []
    classes = np.zeros(-(-capacity // GRAIN))
    np.add.at(classes, (np.arange(1, capacity + 1) - 1) // GRAIN, left[1:])
    fillings = fractional_fillings(classes)
    return min((rounded_plan(left, fillings, share) for share in PLAN_SHARES), key=lambda plan: sum(times for times, _ in plan))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have a `length` from 1 to `capacity`."""
    spark = pieces.sparkSession
    sharded = pieces.withColumn("shard", F.pmod(F.xxhash64(*order), F.lit(RANK_SHARDS)).cast("int"))
    counts = sharded.groupBy("length", "shard").count()
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places, first, sequence = [], Counter(), 0
    for times, filling in filling_plan(histogram, capacity):
        offset = 0
        for n, k in sorted(filling.items()):
            places.append((n, first[n], k, sequence, offset))
            first[n] += times * k
            offset += n * k
        sequence += times
    # One row for each length of each filling: a few thousand rows for any number of pieces.
    table = np.array(sorted(places) or [(0, 0, 1, 0, 0)], np.int64)
    starts_of = np.searchsorted(table[:, 0], np.arange(capacity + 2))
    plan = spark.sparkContext.broadcast((table, starts_of))

    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "shard").orderBy(*order, *[c for c in pieces.columns if c not in order])
    ranked = (sharded.withColumn("rank", F.row_number().over(within) - F.lit(1)).join(bases, ["length", "shard"])
              .withColumn("rank", F.col("rank") + F.col("before")).select(*pieces.columns, "rank"))

    def place(batches):
        table, starts_of = plan.value
        for batch in batches:
            lengths, ranks = (batch.column(name).to_numpy() for name in ("length", "rank"))
            row = np.empty(len(lengths), np.int64)
            for n in np.unique(lengths):
                at, (low, high) = lengths == n, starts_of[n:n + 2]
                row[at] = low + np.searchsorted(table[low:high, 1], ranks[at], "right") - 1
            _, first_rank, times, first_sequence, offset = table[row].T
            copy, slot = np.divmod(ranks - first_rank, times)
            columns = [*batch.columns[:-1], pa.array(first_sequence + copy), pa.array(offset + slot * lengths)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise `doc_id, text` rows and pack them; returns one row per piece with its place.

    Empty and null texts give a piece of one token. Rows that repeat a doc_id are packed each on their
    own; no rows give no pieces. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(token_pieces(docs, vocabulary, capacity).checkpoint(), capacity)


def pack_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
