"""Reading landed tables and choosing the replies a job may use.

Landed tables keep every fetch as it arrived: failed statuses, broken bodies, copies landed twice
and re-fetches. Jobs read them through the helpers here so that all of them agree on which reply
counts for a target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table, stored as `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def json_body(body: str | Column = "body") -> Column:
    """The body parsed as a VARIANT, or NULL when it is not well-formed JSON."""
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def latest_per_target(df: DataFrame, target: list[str], order: list[str]) -> DataFrame:
    """Keep one row per `target`: the greatest by `order` (all descending).

    Spark turns the `row_number() = 1` filter into a group limit that is also applied before the
    shuffle, so re-landed copies are dropped map-side.
    """
    w = Window.partitionBy(*[F.col(c) for c in target]).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def usable_replies(df: DataFrame, *, ok_status: int | Column = 200, body_col: str = "body",
                   parsed_col: str = "v") -> DataFrame:
    """Replies with the success status whose body is well-formed JSON; adds the parsed VARIANT.

    Exploding the one parsed value drops unusable bodies without a filter, which the optimizer would
    push below the projection and so parse every body twice.
    """
    status_ok = F.col("status") == (ok_status if isinstance(ok_status, Column) else F.lit(ok_status))
    parsed = F.filter(F.array(json_body(body_col)), lambda v: v.isNotNull())
    return df.where(status_ok).select("*", F.explode(parsed).alias(parsed_col))
