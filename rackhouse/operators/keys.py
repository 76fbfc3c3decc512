"""Finding the columns that identify the rows of a table."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackhouse.operators.reshape import q

EXCEPTIONS = 0.01  # share of the entries that may repeat the values of a key


def minimal_keys(entries: DataFrame, columns: list[str], exceptions: float = EXCEPTIONS) -> list[tuple[tuple[str, ...], int, int]]:
    """The smallest sets of columns that tell distinct entries apart, as (columns, entries, exceptions).

    The exceptions of a set are the entries less the different values in its columns, and a key has at most
    that share of them. Sets are tried by size, all of one size in a single pass, and a set that contains a
    key already found is never tried. NULL is a value equal to itself. A table without rows has no keys.
    """
    total, found = entries.count(), []
    for size in range(1, len(columns) + 1 if total else 1):
        sets = [s for s in combinations(sorted(columns), size) if not any(set(key) <= set(s) for key, *_ in found)]
        if not sets:
            break
        cells = F.array(*[F.struct(F.lit(i).alias("set"), F.array(*[q(c) if c in s else F.lit(None).cast("string") for c in columns]).alias("cells"))
                          for i, s in enumerate(sets)])
        counts = entries.select(F.explode(cells).alias("tried")).select("tried.*").distinct().groupBy("set").count().collect()
        found += [(sets[r["set"]], total, total - r["count"]) for r in counts if total - r["count"] <= exceptions * total]
    return found


def sharing_entries(entries: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The entries whose values in the columns of a key also occur in another entry."""
    return entries.withColumn("_same", F.count("*").over(Window.partitionBy(*map(q, key)))).where("_same > 1").drop("_same")
