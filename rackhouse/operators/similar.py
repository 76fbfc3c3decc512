"""Pairs of names with a single typing error between them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_error_apart(names: DataFrame, column: str = "name", within: tuple[str, ...] = ()) -> DataFrame:
    """Pairs (a, b), a before b, that differ by one character inserted, left out or replaced, or two swapped.

    Every name is listed under itself and under each text that leaves out one of its characters. Two names with
    one error between them share such a text, and where each lost its character tells whether that error is the
    only difference, so names are joined on these texts and never compared with all others. Names must also
    agree in the columns `within`, which are part of the join key. NULL and empty names are left out, and
    repeated ones count once. Characters are Unicode code points.
    """
    name = F.col(column)
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.struct(
        F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))).alias("text"), i.alias("place"),
        F.substring(name, i, F.lit(1)).alias("lost")))
    itself = F.array(F.struct(name.alias("text"), F.lit(0).alias("place"), F.lit("").alias("lost")))
    listed = names.where(name != "").select(name.alias("name"), *within).distinct().select(
        F.col("name"), *within, F.explode(F.concat(itself, shorter).alias("key")).alias("key"))
    listed = listed.select("name", *within, "key.*")
    a, b = listed.alias("a"), listed.alias("b")
    places = F.col("a.place"), F.col("b.place")
    swapped = (F.abs(places[0] - places[1]) == 1) & (F.col("a.lost") == F.col("b.lost"))
    one_error = (places[0] == 0) | (places[1] == 0) | (places[0] == places[1]) | swapped
    same = reduce(lambda x, y: x & y, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in within], F.col("a.text") == F.col("b.text"))
    return (a.join(b, same & (F.col("a.name") < F.col("b.name")) & one_error)
            .select(F.col("a.name").alias("a"), F.col("b.name").alias("b")).distinct())
