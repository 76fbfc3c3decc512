"""Near-duplicate vectors: random-hyperplane hashing in several tables, exact cosine, connected components.

Vectors are hashed once per table by the signs of random projections; only vectors with the same label
and the same hash in some table are compared, with their exact cosine. A task reports
the number of links per vector and a spanning forest of its links instead of all pairs. A large bucket is dealt into blocks, each pair of blocks being a task's work.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.llm.vectors import matrix, usable_vectors
from rackhouse.operators.components import connected_components
from rackhouse.session import checkpoint_dir

COSINE = 0.98
TABLES, BITS = 32, 18   # a pair at cosine 0.98 shares no hash with probability 2 in 100,000
BLOCK = 1000            # vectors of one bucket that are compared together


def _keys(vectors: DataFrame) -> DataFrame:
    """Add `keys`: the hash of (id, vector, label, weight) rows in every table."""
    def hashed(batches):
        planes = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = matrix(batch.column(1))
            if planes is None:
                planes = np.random.default_rng(7).normal(size=(rows.shape[1], TABLES * BITS))
            signs = (rows @ planes >= 0).reshape(len(rows), TABLES, BITS)
            keys = (signs @ (1 << np.arange(BITS))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(
                np.arange(0, keys.size + 1, TABLES, dtype=np.int32), pa.array(keys.ravel()))], names=[*batch.schema.names, "keys"])

    return vectors.mapInArrow(hashed, "id bigint, vector array<double>, label string, copies bigint, keys array<int>")


def _links(bucket: np.ndarray, block: np.ndarray, crossing: np.ndarray, table: np.ndarray, rows: np.ndarray,
           keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Linked positions in rows sorted by bucket, each link only in the first table that shows it."""
    found, step = [], 1
    while True:
        at = np.flatnonzero(bucket[:-step] == bucket[step:])
        if not len(at):
            break
        at = at[~crossing[at] | (block[at] != block[at + step])]
        at = at[np.einsum("ij,ij->i", rows[at], rows[at + step]) >= COSINE]
        earlier = (keys[at] == keys[at + step]) & (np.arange(TABLES) < table[at, None])
        at = at[~earlier.any(axis=1)]
        found.append((at, at + step))
        step += 1
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.empty(0, np.int64),) * 2


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Those links that are needed to keep what they connect together."""
    parent, needed = list(range(size)), []
    for number, (i, j) in enumerate(zip(a.tolist(), b.tolist())):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        while parent[j] != j:
            parent[j] = j = parent[parent[j]]
        if i != j:
            parent[max(i, j)] = min(i, j)
            needed.append(number)
    return np.array(needed, np.int64)


def _compare(batches):
    """Per vector the copies it links to (a = b), and links that connect groups (links = 0)."""
    held = None
    for batch in chain(batches, [None]):
        if batch is not None:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if held is None or not held.num_rows:
            continue
        bucket = held.column("bucket").to_numpy()
        # The last bucket may go on in the next batch.
        whole = len(bucket) if batch is None else int(np.flatnonzero(bucket != bucket[-1])[-1] + 1) if bucket[0] != bucket[-1] else 0
        part, held = held.slice(0, whole).combine_chunks(), held.slice(whole)
        if not whole:
            continue
        ids, copies, block, table = (part.column(c).to_numpy() for c in ("id", "copies", "block", "table"))
        rows = matrix(part.column("vector").combine_chunks())
        rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        crossing = part.column("crossing").to_numpy()
        a, b = _links(bucket[:whole], block, crossing, table, rows, matrix(part.column("keys").combine_chunks()))
        links = (np.bincount(a, copies[b], whole) + np.bincount(b, copies[a], whole)).astype(np.int64)
        met, needed = np.flatnonzero(links), _forest(a, b, whole)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([ids[met], ids[a[needed]]])), pa.array(np.concatenate([ids[met], ids[b[needed]]])),
            pa.array(np.concatenate([links[met], np.zeros(len(needed), np.int64)]))], names=["a", "b", "links"])


def duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Return id, n_links, component_id and kept for each row.

    Two rows are linked when their labels are equal and not null and the cosine of their vectors is at
    least COSINE. Vectors that are null, zero or not finite have no links and stand alone. Equal vectors
    are compared once, with the number of their copies. Ids are expected to be unique; a row with a null
    id stands alone.
    """
    checkpoint_dir(rows.sparkSession)
    usable = usable_vectors(rows, id_col, vector_col, F.col(label_col).cast("string").alias("label")).where("label is not null")
    content = usable.select("id", "label", F.sha2(F.array_join(F.col("vector").cast("array<string>"), ","), 256).alias("content")).checkpoint()
    firsts = content.groupBy("label", "content").agg(F.min("id").alias("first"), F.count("*").alias("copies")).checkpoint()
    distinct = usable.join(firsts.select(F.col("first").alias("id"), "copies"), "id").select("id", "vector", "label", "copies")
    keyed = _keys(distinct).checkpoint()
    in_tables = keyed.select("id", "label", F.posexplode("keys").alias("table", "key"))
    sizes = in_tables.groupBy("label", "table", "key").count().where("count > 1").withColumn(
        "blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count").checkpoint()
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (in_tables.join(sizes, ["label", "table", "key"]).withColumn("block", block).withColumn("other", other)
              .select("id", "table", "block", (F.col("block") != F.col("other")).alias("crossing"),
                      F.xxhash64("label", "table", "key", F.least("block", "other"), F.greatest("block", "other")).alias("bucket")))
    compared = (placed.join(keyed.select("id", "vector", "copies", "keys"), "id")
                .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compare, "a bigint, b bigint, links bigint").checkpoint())
    links = compared.groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected_components(compared.where("a <> b").select("a", "b"))
    of_first = (firsts.join(links, firsts["first"] == links["a"], "left").join(groups, firsts["first"] == groups["node"], "left")
                .select("label", "content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "first").alias("found")))
    of_row = content.join(of_first, ["label", "content"]).select("id", "n_links", "found")
    return (rows.select(F.col(id_col)).join(of_row, F.col(id_col) == F.col("id"), "left")
            .select(id_col, F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("found", F.col(id_col).cast("bigint")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def duplicate_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return duplicate_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
