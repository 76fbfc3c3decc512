"""Overlaps of time intervals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_overlap(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """For intervals (keys, start, end) return per key how many there are and when most of them overlap.

    `peak` is the largest number that hold at one moment, `peak_start` the first such moment and `peak_seconds`
    how long it lasts in all. An interval includes its start but not its end; intervals that do not end after
    they start, or lack either time, are left out.

    Starts and ends are first added up per moment. The running count is then taken within each hour and the
    count at its start carried over from the hours before, so that a key with very many intervals is spread
    over its hours, each with 3,600 moments at most where times are whole seconds.
    """
    found = intervals.where(F.col("end") > F.col("start"))
    edges = found.select(*keys, F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun")))).alias("edge")).select(*keys, "edge.*")
    moments = edges.groupBy(*keys, "at").agg(
        F.sum("change").alias("change"), F.sum("begun").alias("begun")).withColumn("hour", F.substring(F.col("at").cast("string"), 1, 13))
    by_hour = Window.partitionBy(*keys).orderBy("hour")
    hours = moments.groupBy(*keys, "hour").agg(F.sum("change").alias("change"), F.min("at").alias("first")).select(
        *keys, "hour", F.coalesce(F.sum("change").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carried"),
        F.lead("first").over(by_hour).alias("next_hour"))
    in_hour = Window.partitionBy(*keys, "hour").orderBy("at")
    m, h = moments.alias("m"), hours.alias("h")
    same = reduce(lambda a, b: a & b, [F.col(f"m.{k}").eqNullSafe(F.col(f"h.{k}")) for k in keys], F.col("m.hour") == F.col("h.hour"))
    running = m.join(h, same).select("m.*", "carried", "next_hour").select(
        *keys, "at", "begun", (F.col("carried") + F.sum("change").over(in_hour)).alias("peak"),
        F.coalesce(F.lead("at").over(in_hour), "next_hour").alias("until"))
    seconds = F.sum(F.col("until") - F.col("at")).cast("interval second").cast("bigint")
    levels = running.groupBy(*keys, "peak").agg(F.min("at").alias("peak_start"), seconds.alias("peak_seconds"), F.sum("begun").alias("begun"))
    return levels.groupBy(*keys).agg(F.sum("begun").alias("intervals"), F.max(F.struct("peak", "peak_start", "peak_seconds")).alias("most")).select(
        *keys, "intervals", "most.*")
