"""Equi-joins against hand-kept master sheets and between sources.

Master sheets are small but their size is not bounded by contract, so no join here forces a
broadcast: adaptive execution measures the built side at runtime and broadcasts it only under
`spark.sql.autoBroadcastJoinThreshold`, falling back to a shuffled join otherwise. Null-safe
matching keeps the spreadsheet semantics in which empty keys match each other; adaptive skew
handling splits a partition that a null-heavy key makes large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackhouse.operators.reshape import q


def _cond(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool):
    parts = [(left[f"`{k}`"].eqNullSafe(right[f"`{k}`"]) if null_safe else left[f"`{k}`"] == right[f"`{k}`"])
             for k in keys]
    return reduce(lambda a, b: a & b, parts)


def lookup_left(df: DataFrame, master: DataFrame, keys: list[str], *, null_safe: bool = True) -> DataFrame:
    """Left join adding the master's other columns; repeated master keys repeat rows, as in a lookup sheet."""
    left, right = df.alias("l"), master.alias("r")
    extra = [c for c in master.columns if c not in keys]
    joined = left.join(right, _cond(left, right, keys, null_safe), "left")
    return joined.select([F.col("l." + f"`{c}`") for c in df.columns] + [F.col("r." + f"`{c}`") for c in extra])


def lookup_coalesce(df: DataFrame, master: DataFrame, keys: list[str], fill: list[str], *,
                    null_safe: bool = True) -> DataFrame:
    """Left lookup where the row's own value of each `fill` column wins and the master fills its NULLs."""
    left, right = df.alias("l"), master.alias("r")
    joined = left.join(right, _cond(left, right, keys, null_safe), "left")
    extra = [c for c in master.columns if c not in keys and c not in fill]
    cols = [F.coalesce(F.col(f"l.`{c}`"), F.col(f"r.`{c}`")).alias(c) if c in fill else F.col(f"l.`{c}`")
            for c in df.columns]
    return joined.select(cols + [F.col(f"r.`{c}`") for c in extra])


def reconcile_outer(left: DataFrame, right: DataFrame, keys: list[str], *, null_safe: bool = True,
                    suffixes: tuple[str, str] = ("_x", "_y"), indicator: str | None = None) -> DataFrame:
    """Full outer join on `keys`; each key is the coalesce of both sides.

    Rows with equal keys merge (duplicates give every pair, as a merge does); rows without a match
    keep NULLs for the other side. Other shared columns get `suffixes`. With `indicator`, a column
    of that name says `both`, `left_only` or `right_only`.
    """
    lt = left.withColumn("_in_left", F.lit(True)).alias("a")
    rt = right.withColumn("_in_right", F.lit(True)).alias("b")
    joined = lt.join(rt, _cond(lt, rt, keys, null_safe), "full")
    shared = set(left.columns) & set(right.columns)
    cols = []
    for c in left.columns:
        if c in keys:
            cols.append(F.coalesce(F.col(f"a.`{c}`"), F.col(f"b.`{c}`")).alias(c))
        elif c in shared:
            cols.append(F.col(f"a.`{c}`").alias(c + suffixes[0]))
        else:
            cols.append(F.col(f"a.`{c}`"))
    for c in right.columns:
        if c in keys:
            continue
        cols.append(F.col(f"b.`{c}`").alias(c + suffixes[1]) if c in shared else F.col(f"b.`{c}`"))
    if indicator:
        cols.append(F.when(F.col("a._in_left") & F.col("b._in_right"), F.lit("both"))
                    .when(F.col("a._in_left"), F.lit("left_only")).otherwise(F.lit("right_only")).alias(indicator))
    return joined.select(cols)


def missing_from(expected: DataFrame, present: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `expected` with no row of `present` equal on `keys` (exact text match)."""
    return expected.join(present.select(*keys), keys, "left_anti")


def belonging_to(df: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `df` whose keys occur in `wanted`."""
    return df.join(wanted.select(*keys), keys, "left_semi")
