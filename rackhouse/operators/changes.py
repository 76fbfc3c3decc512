"""Differences between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackhouse.operators.reshape import nan_to_null, q


def row_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys, `change` (added, removed or changed) and the names of the `columns` that differ.

    Equal rows cancel each other one by one in a single aggregate over both versions, so only rows that differ
    go on to be matched by key. NULL equals NULL, and NaN counts as NULL. Where a key is repeated, what is
    left of it is paired in a fixed order; a copy without a partner was added or removed.
    """
    names = after.columns
    both = (nan_to_null(before).select(*map(q, names), F.lit(-1).alias("_side"))
            .union(nan_to_null(after).select(*map(q, names), F.lit(1).alias("_side"))))
    left = both.groupBy(*map(q, names)).agg(F.sum("_side").alias("_copies")).where("_copies <> 0")
    copies = left.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("_copies"))).alias("_n"))
    order = Window.partitionBy(*map(q, keys), F.signum("_copies")).orderBy(F.xxhash64(*map(q, names)), "_n")
    numbered = copies.withColumn("_place", F.row_number().over(order))
    row = F.struct(*map(q, names))
    # The two versions of a row meet in one group of at most two.
    pairs = numbered.groupBy(*map(q, keys), "_place").agg(
        F.max(F.when(F.col("_copies") < 0, row)).alias("_old"), F.max(F.when(F.col("_copies") > 0, row)).alias("_new"))
    differing = F.array_compact(F.array(*[F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.lit(c)) for c in names]))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return pairs.select(*map(q, keys), change.alias("change"),
                        F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("columns"))
