"""A keyed table kept current by micro-batch upserts.

Each micro-batch writes the rows it changed to `batches/batch=<id>/`, overwriting that folder when
a batch is replayed after a restart, so replays are idempotent. The current table holds, per key,
the row of the newest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def upsert_writer(path: str):
    """A `foreachBatch` function that records one micro-batch's changed rows under `path`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batches/batch={batch_id}")
    return write


def read_current(spark: SparkSession, path: str, key: list[str], schema: str) -> DataFrame:
    """The current rows of a keyed table: per key, the row of its newest batch."""
    rows = spark.read.schema(f"{schema}, batch bigint").parquet(f"{path}/batches")
    w = Window.partitionBy(*key).orderBy(F.col("batch").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch")
