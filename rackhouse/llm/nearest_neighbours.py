"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a bounded sample turns vectors into binary codes (principal directions, then
iterative quantisation). Codes are cut into substrings and every vector is indexed under each. By the
pigeonhole principle two codes within Hamming distance r differ in some substring by at most
r // SUBSTRINGS bits, so probing the substrings that near finds every code in the radius. Those
candidates are ranked by exact distance on the original vectors.

Queries are taken in blocks that are small enough to broadcast; each task indexes its share of the
vectors and returns its own nearest, which are merged per query. A query with few candidates in a share
is probed there again with a wider radius, so isolated vectors get their neighbours too. No key gathers rows, so equal vectors
in any number do no harm.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackhouse.llm.vectors import matrix, usable_vectors

SAMPLE = 10_000          # most vectors from which rotation and radius are learned
ROUNDS = 30              # of iterative quantisation
SUBSTRING_BITS = 8
MOST_BITS = 64
COVERED = 0.99           # share of the sample's true neighbours that the radius takes in
LEAST_TRIED = 3          # candidates per wanted neighbour that each share of the vectors must offer
QUERY_BLOCK = 10_000     # queries broadcast together
QUERIES_AT_ONCE = 256    # queries that a task probes together


def learn_codes(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are the code: principal directions rotated towards the corners of a cube."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, directions = np.linalg.eigh(centred.T @ centred)
    projection = directions[:, ::-1][:, :MOST_BITS]
    reduced = centred @ projection
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(projection.shape[1],) * 2))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
        rotation = (left @ right).T
    return mean, projection @ rotation


def codes(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """One row of substrings (bytes) per vector."""
    return np.packbits((vectors - mean) @ projection >= 0, axis=1)


def learn_radius(sample: np.ndarray, coded: np.ndarray, k: int) -> int:
    """Hamming radius that holds COVERED of the true neighbours within the sample.

    In the whole table neighbours are at least as near, so the radius holds as many of them or more.
    """
    found = []
    for row in range(min(300, len(sample))):
        nearest_rows = np.argsort(((sample - sample[row]) ** 2).sum(axis=1))[1:k + 1]
        found.append(np.bitwise_count(coded[nearest_rows] ^ coded[row]).sum(axis=1))
    distances = np.concatenate(found)
    return int(np.quantile(distances, COVERED, method="higher")) if len(distances) else 0


def in_radius(coded: np.ndarray, wanted: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All (query, row) positions whose codes differ in at most `radius` bits, by probing every substring."""
    parts = coded.shape[1]
    masks = np.array([sum(1 << b for b in bits) for n in range(min(radius // parts, SUBSTRING_BITS) + 1)
                      for bits in combinations(range(SUBSTRING_BITS), n)], np.uint8)
    met = np.zeros((len(wanted), len(coded)), bool)
    for part in range(parts):
        order = np.argsort(coded[:, part], kind="stable")
        held = np.bincount(coded[:, part], minlength=1 << SUBSTRING_BITS)
        starts = np.cumsum(held) - held
        probes = wanted[:, part, None] ^ masks
        sizes = held[probes]
        query = np.repeat(np.arange(len(wanted)), sizes.sum(axis=1))
        sizes, begins = sizes.ravel(), starts[probes].ravel()
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        met[query, order[np.repeat(begins, sizes) + within]] = True
    query, row = np.nonzero(met)
    near = np.bitwise_count(coded[row] ^ wanted[query]).sum(axis=1) <= radius
    return query[near], row[near]


def probed(coded: np.ndarray, wanted: np.ndarray, radius: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) positions within `radius`, which widens for queries with under `least` rows until they have them."""
    pending, found = np.arange(len(wanted)), []
    least = min(least, len(coded))
    while len(pending):
        query, row = in_radius(coded, wanted[pending], radius)
        enough = np.bincount(query, minlength=len(pending)) >= least
        found.append((pending[query[enough[query]]], row[enough[query]]))
        pending, radius = pending[~enough], radius + coded.shape[1]
    return tuple(np.concatenate(side) for side in zip(*found))


def nearest(rows: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Return (query_id, rank, id, score): up to `k` nearest other rows of each query by Euclidean distance.

    `queries` are rows of the same table. Equal distances go to the smaller id. Vectors that are null,
    zero or not finite take no part, neither do rows with a null id. Every query gets `k` rows, or all
    others if there are fewer. Vectors must have one length.
    """
    spark = rows.sparkSession
    vectors = usable_vectors(rows, id_col, vector_col)
    picked = vectors.orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()
    sample = matrix(picked.column("vector").combine_chunks())
    schema = "query_id bigint, rank int, id bigint, score double"
    if len(sample) < 2:
        return spark.createDataFrame([], schema)
    mean, projection = learn_codes(sample)
    radius = learn_radius(sample, codes(sample, mean, projection), k)
    asked = usable_vectors(queries, id_col, vector_col)
    parts = -(-asked.count() // QUERY_BLOCK)
    found = None
    for number in range(parts):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == number).toArrow()
        if not block.num_rows:
            continue
        query_ids, query_rows = block.column("id").to_numpy(), matrix(block.column("vector").combine_chunks())
        shared = spark.sparkContext.broadcast((query_ids, query_rows, codes(query_rows, mean, projection)))

        def search(batches, shared=shared):
            query_ids, query_rows, wanted = shared.value
            for batch in batches:
                if not batch.num_rows:
                    continue
                ids, held = batch.column(0).to_numpy(), matrix(batch.column(1))
                coded = codes(held, mean, projection)
                for first in range(0, len(query_ids), QUERIES_AT_ONCE):
                    query, row = probed(coded, wanted[first:first + QUERIES_AT_ONCE], radius, LEAST_TRIED * k + 1)
                    query = query + first
                    other = ids[row] != query_ids[query]
                    query, row = query[other], row[other]
                    score = np.empty(len(row))
                    for at in range(0, len(row), 50_000):
                        part = slice(at, at + 50_000)
                        score[part] = np.sqrt(((held[row[part]] - query_rows[query[part]]) ** 2).sum(axis=1))
                    order = np.lexsort((ids[row], score, query))
                    query, row, score = query[order], row[order], score[order]
                    top = np.arange(len(query)) - np.searchsorted(query, query) < k
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids[query[top]]), pa.array(ids[row[top]]), pa.array(score[top])],
                                                     names=["query_id", "id", "score"])

        hits = vectors.mapInArrow(search, "query_id bigint, id bigint, score double")
        found = hits if found is None else found.union(hits)
    if found is None:
        return spark.createDataFrame([], schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_neighbours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth vector, among all others."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest(rows, rows.where("vec_id % 100 = 0")).withColumnRenamed("id", "vec_id")
