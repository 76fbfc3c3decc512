"""Replies of the SAN monitoring APIs: storage-group pages linked by `next`, and storage hosts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackhouse.session import checkpoint_dir
from rackhouse.sources.landing import latest_per_target, usable_replies


def usable_pages(replies: DataFrame, endpoint: str) -> DataFrame:
    """The latest usable reply per `request_url` of `endpoint` (status 200, body parses)."""
    usable = usable_replies(replies.where(F.col("endpoint") == endpoint))
    return latest_per_target(usable, ["request_url"], ["fetched_at", "reply_id"])


def storage_groups(replies: DataFrame) -> DataFrame:
    """Every storage group of the usable storage-group pages, sizes in bytes as integers."""
    pages = usable_pages(replies, "storage_groups")
    items = pages.select("tenant", F.explode(F.try_variant_get("v", "$.results", "array<variant>")).alias("g"))

    def f(key: str, t: str = "string"):
        return F.try_variant_get("g", f"$.{key}", t).alias(key)

    return items.select("tenant", f("id"), f("name"), f("array"), f("total_size", "bigint"),
                        f("allocated_size", "bigint"))


def storage_hosts(replies: DataFrame) -> DataFrame:
    """Every host of the usable storage-host replies, with capacities in bytes."""
    pages = usable_pages(replies, "storage_hosts")
    items = pages.select("tenant", F.explode(F.try_variant_get("v", "$.data", "array<variant>")).alias("h"))
    return items.select("tenant", F.try_variant_get("h", "$.name", "string").alias("name"),
                        F.try_variant_get("h", "$.san_capacity_bytes", "bigint").alias("san_capacity_bytes"),
                        F.try_variant_get("h", "$.used_san_capacity_bytes", "bigint").alias("used_san_capacity_bytes"),
                        F.to_json(F.try_variant_get("h", "$.details", "variant")).alias("details"))


def page_chain(replies: DataFrame, first_page_pattern: str = r"[?&]offset=0(&|$)") -> DataFrame:
    """The storage-group pages reached from each tenant's first page by following `paging.next`.

    Rows are (tenant, hop, request_url, groups). The chain stops at a NULL next, at a next with no
    usable reply, or at a URL already reached. Chains are walked by pointer doubling: each round
    doubles the jump length with one join, so a chain of n pages takes about log2(n) rounds rather
    than n, and every round is checkpointed to keep the plan small.
    """
    spark = replies.sparkSession
    checkpoint_dir(spark)
    pages = usable_pages(replies, "storage_groups").select(
        "tenant", "request_url",
        F.try_variant_get("v", "$.paging.next", "string").alias("next_url"),
        F.size(F.try_variant_get("v", "$.results", "array<variant>")).cast("bigint").alias("groups")).checkpoint()
    n = pages.groupBy("tenant").count().agg(F.max("count")).first()[0] or 0
    rounds = max(1, math.ceil(math.log2(n + 1)))
    urls = pages.select(F.col("request_url").alias("dst"))
    jump = (pages.where(F.col("next_url").isNotNull())
                 .select(F.col("request_url").alias("src"), F.col("next_url").alias("dst"))
                 .join(urls, "dst").checkpoint())
    reached = (pages.where(F.col("request_url").rlike(first_page_pattern))
                    .select("tenant", F.col("request_url").alias("url"), F.lit(0).alias("hop")).checkpoint())
    for r in range(rounds):
        step = 2 ** r
        ahead = (reached.join(jump, reached["url"] == jump["src"])
                        .select("tenant", F.col("dst").alias("url"), (F.col("hop") + step).alias("hop")))
        reached = reached.unionByName(ahead).checkpoint()
        if r + 1 < rounds:
            a, b = jump.alias("a"), jump.alias("b")
            jump = (a.join(b, F.col("a.dst") == F.col("b.src"))
                     .select(F.col("a.src").alias("src"), F.col("b.dst").alias("dst")).checkpoint())
    firsts = reached.groupBy("tenant", "url").agg(F.min("hop").alias("first_hop"))
    repeats = (reached.join(firsts, ["tenant", "url"]).where(F.col("hop") > F.col("first_hop"))
                      .groupBy("tenant").agg(F.min("hop").alias("cut")))
    kept = (reached.join(repeats, "tenant", "left")
                   .where(F.col("cut").isNull() | (F.col("hop") < F.col("cut"))))
    out = kept.join(pages.select(F.col("request_url").alias("url"), "groups"), "url")
    return out.select("tenant", F.col("hop").cast("int").alias("hop"), F.col("url").alias("request_url"), "groups")
