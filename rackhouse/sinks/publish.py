"""Full-refresh publishing with an atomic switch, lookup-friendly layout and SQL over published tables.

A published table lives in a folder holding `data/run=<id>/` snapshots and `commits/run=<id>/`
markers. A run writes its snapshot first (staging) and only then its commit marker, so readers,
which read the snapshot of the newest commit, see either the previous complete table or the new
one, never a mix; a failed or stopped run leaves no marker and changes nothing. Earlier snapshots
are left to the storage's retention policy.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.operators.reshape import q


def new_run_id() -> str:
    """A run id that sorts by start time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def keyed_layout(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by `key`, so each file covers a narrow key range and lookups skip files by min/max.

    A hash of the row breaks ties, so a key with very many rows fills several files.
    """
    spread = F.xxhash64(*[q(c) for c in df.columns])
    ranges = (q(key), spread)
    out = df.repartitionByRange(partitions, *ranges) if partitions else df.repartitionByRange(*ranges)
    return out.sortWithinPartitions(q(key))


def replace_table(df: DataFrame, path: str, *, lookup_key: str | None = None, run_id: str | None = None,
                  jdbc: dict | None = None) -> DataFrame:
    """Publish `df` as the new full snapshot of the table at `path` and return the published table.

    With `lookup_key`, files are laid out by that key (see `keyed_layout`). With `jdbc` (url,
    dbtable and driver options), the snapshot is also written to a database table in
    `batchsize` chunks, replacing it.
    """
    spark = df.sparkSession
    run = run_id or new_run_id()
    out = keyed_layout(df, lookup_key) if lookup_key else df
    out.write.mode("overwrite").parquet(f"{path}/data/run={run}")
    spark.createDataFrame([(run, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], "run string, at timestamp_ntz") \
        .coalesce(1).write.mode("overwrite").json(f"{path}/commits/run={run}")
    if jdbc:
        opts = {"batchsize": "1000", "truncate": "false", **jdbc}
        read_published(spark, path).write.mode("overwrite").format("jdbc").options(**opts).save()
    return read_published(spark, path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed snapshot of the table at `path`."""
    latest = spark.read.schema("run string, at timestamp_ntz").json(f"{path}/commits").agg(F.max("run")).first()[0]
    if latest is None:
        raise FileNotFoundError(f"no committed snapshot under {path}")
    return spark.read.parquet(f"{path}/data/run={latest}")


def sql_over_tables(spark: SparkSession, tables: dict[str, str], statement: str, args: dict | None = None) -> DataFrame:
    """Run a parameterised statement (`:name` markers) over published tables, given as name and path.

    The names are views of a session made for the statement, so the caller's own views stay as they are.
    """
    session = spark.newSession()
    for name, path in tables.items():
        read_published(session, path).createOrReplaceTempView(name)
    return session.sql(statement, args=args or {})
