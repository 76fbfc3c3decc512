"""Reshaping: attribute pivots, renames, header and column clean-up, token explosion, unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from rackhouse.functions.text import whitespace_tokens


def q(name: str) -> Column:
    """Column by exact name; names here contain dots, pipes, spaces and parentheses."""
    return F.col("`" + name.replace("`", "``") + "`")


def attribute_pivot(bag: DataFrame, id_cols: list[str], attributes: list[str], *, name_col: str = "name",
                    value_col: str = "value", ord_col: str = "ord") -> DataFrame:
    """One wide row per resource with one column per wanted attribute.

    When a name occurs more than once in a bag, the item with the greatest ordinal wins (so a stat
    listed after a property of the same name wins). A resource whose bag has none of the wanted
    names keeps an all-NULL row. The aggregation is partial per map task, so a hot resource costs
    one small buffer, and names outside the allow-list never enter a buffer.
    """
    aggs = [F.max_by(F.col(value_col), F.when(F.col(name_col) == F.lit(a), F.col(ord_col))).alias(a)
            for a in attributes]
    return bag.groupBy(*id_cols).agg(*aggs)


def rename_select(df: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    """Rename, order and prune columns in one projection: `mapping` is (source, output) in output order."""
    return df.select([q(src).alias(dst) for src, dst in mapping])


def drop_repeated_headers(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows in which every cell of `columns` (default all) equals its own column name.

    Concatenated reports repeat their header line; a row matching the header in some cells only,
    such as a client literally named `Client`, stays.
    """
    cols = columns or df.columns
    cond = reduce(lambda a, b: a & b, [q(c).cast("string").eqNullSafe(F.lit(c)) for c in cols])
    return df.where(~cond)


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Among column names equal ignoring case keep only the first by position, with its spelling."""
    names = df.columns
    seen: set[str] = set()
    keep = []
    for i, n in enumerate(names):
        if n.lower() not in seen:
            seen.add(n.lower())
            keep.append(i)
    if len(keep) == len(names):
        return df
    positional = df.toDF(*[f"_c{i}" for i in range(len(names))])
    return positional.select([F.col(f"_c{i}").alias(names[i]) for i in keep])


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every float and double column; other values, infinities included, stay."""
    return df.select([
        F.when(~F.isnan(q(f.name)), q(f.name)).alias(f.name) if isinstance(f.dataType, (DoubleType, FloatType))
        else q(f.name)
        for f in df.schema.fields
    ])


def explode_tokens(df: DataFrame, column: str, output: str | None = None) -> DataFrame:
    """One row per white-space separated token of `column`; NULL or blank cells keep one NULL row."""
    return df.withColumn(output or column, F.explode_outer(whitespace_tokens(q(column))))


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; columns a frame lacks are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
