"""Replies of the VM and host monitoring API: resource lists, property lists and stats.

Every reply body is parsed once into a VARIANT; a body that is not well-formed JSON is unusable.
For properties and stats, the reply that counts for a resource is its latest usable one (latest
`fetched_at`, then largest `reply_id`); older re-fetches and failed replies are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackhouse.sources.landing import latest_per_target, usable_replies


NUMERIC_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def resource_ids(replies: DataFrame) -> DataFrame:
    """(resource_kind, resource_id) for every listed entry carrying an identifier.

    Copies landed under the same `reply_id` count once; a page landed again under a new id repeats
    its identifiers, as the source did.
    """
    pages = usable_replies(replies.where(F.col("endpoint") == "resources"))
    listed = F.transform(F.try_variant_get("v", "$.resourceList", "array<variant>"),
                         lambda item: F.try_variant_get(item, "$.identifier", "string"))
    # Only the identifiers are shuffled to drop copies, not the parsed pages.
    once = pages.select("reply_id", "resource_kind", listed.alias("ids")).dropDuplicates(["reply_id"])
    return (once.select("resource_kind", F.explode("ids").alias("resource_id"))
                .where(F.col("resource_id").isNotNull()))


def latest_usable(replies: DataFrame, endpoint: str) -> DataFrame:
    """The latest usable reply of `endpoint` per resource, with its parsed body in `v`."""
    usable = usable_replies(replies.where(F.col("endpoint") == endpoint).drop("page"))
    return latest_per_target(usable, ["resource_id"], ["fetched_at", "reply_id"])


def resource_properties(replies: DataFrame) -> DataFrame:
    """One row per item of each resource's property list, in list order, names and values as given."""
    latest = latest_usable(replies, "properties")
    items = latest.select("resource_kind", "resource_id",
                          F.posexplode(F.try_variant_get("v", "$.property", "array<variant>")).alias("pos", "item"))
    return items.select("resource_kind", "resource_id", F.col("pos").cast("int").alias("pos"),
                        F.try_variant_get("item", "$.name", "string").alias("name"),
                        F.try_variant_get("item", "$.value", "string").alias("value"))


def _wanted_for(kind: Column, wanted: dict[str, list[str]]) -> Column:
    expr = None
    for k, names in wanted.items():
        arr = F.array(*[F.lit(n) for n in names])
        expr = F.when(kind == k, arr) if expr is None else expr.when(kind == k, arr)
    return expr


def _text(item: Column, path: str) -> Column:
    return F.try_variant_get(item, path, "string")


def _reading(stat: Column) -> Column:
    """The first number of a stat's data; NULL when that is not a number."""
    first = F.try_variant_get(stat, "$.data[0]", "variant")
    return F.when(F.schema_of_variant(first).rlike(NUMERIC_TYPES), F.try_variant_get(stat, "$.data[0]", "double"))


def metric_lists(replies: DataFrame, wanted: dict[str, list[str]]) -> DataFrame:
    """(resource_kind, resource_id, stats): each resource's wanted stats in list order, as parsed.

    A resource whose `values` is empty, or one of whose wanted stats has no data at all, has no row.
    """
    latest = latest_usable(replies, "stats")
    values = F.try_variant_get("v", "$.values", "array<variant>")
    stats = F.try_variant_get(F.get(values, 0), "$['stat-list'].stat", "array<variant>")
    names = _wanted_for(F.col("resource_kind"), wanted)
    kept = F.filter(stats, lambda s: F.array_contains(names, _text(s, "$.statKey.key")))

    def no_data(s: Column) -> Column:
        data = F.try_variant_get(s, "$.data", "variant")
        arr = F.try_variant_get(s, "$.data", "array<variant>")
        return data.isNull() | F.is_variant_null(data) | F.coalesce(F.size(arr) == 0, F.lit(False))

    ok = (F.size(values) > 0) & ~F.exists(kept, no_data)
    return latest.where(F.coalesce(ok, F.lit(False))).select("resource_kind", "resource_id", kept.alias("stats"))


def latest_metrics(replies: DataFrame, wanted: dict[str, list[str]]) -> DataFrame:
    """The first reading of each wanted stat from the first `values` entry of the latest usable reply.

    `wanted` maps a resource kind to its stat keys (exact, case-sensitive). `pos` numbers the kept
    stats in list order. A reading that is not numeric is NULL.
    """
    rows = metric_lists(replies, wanted).select("resource_kind", "resource_id", F.posexplode("stats").alias("pos", "stat"))
    return rows.select("resource_kind", "resource_id", F.col("pos").cast("int").alias("pos"),
                       _text(F.col("stat"), "$.statKey.key").alias("name"), _reading(F.col("stat")).alias("value"))


def attribute_columns(replies: DataFrame, kind: str, attributes: list[str], stats: list[str]) -> DataFrame:
    """One row per listed resource of `kind` with one text column per attribute.

    Only replies of that kind are parsed, and each resource's wanted items are picked from its two
    latest replies without spreading them over rows. The joins ask for a merge: shuffled replies look small
    enough to broadcast, but what is read from them grows with the number of resources. Of items with one name the last counts, and a
    stat counts before a property. A resource with none of the attributes keeps a row of NULLs.
    """
    own = replies.where(F.col("resource_kind") == kind)
    names = F.array(*[F.lit(a) for a in attributes])
    listed = F.filter(F.try_variant_get("v", "$.property", "array<variant>"),
                      lambda p: F.array_contains(names, _text(p, "$.name")))
    properties = latest_usable(own, "properties").select("resource_id", F.transform(
        listed, lambda p: F.struct(_text(p, "$.name").alias("name"), _text(p, "$.value").alias("value"))).alias("properties"))
    metrics = metric_lists(own, {kind: stats}).select("resource_id", F.transform("stats", lambda s: F.struct(
        _text(s, "$.statKey.key").alias("name"), decimal_text(_reading(s)).alias("value"))).alias("metrics"))
    none = F.array().cast("array<struct<name:string,value:string>>")
    items = (resource_ids(own).select("resource_id").distinct()
             .join(properties.hint("merge"), "resource_id", "left").join(metrics.hint("merge"), "resource_id", "left")
             .select("resource_id", F.concat(F.coalesce("properties", none), F.coalesce("metrics", none)).alias("items")))

    def last(attribute: str) -> Column:
        same = F.filter("items", lambda i: i["name"] == attribute)
        return F.try_element_at(same, F.lit(-1))["value"].alias(attribute)

    return items.select("resource_id", *[last(a) for a in attributes])


def decimal_text(x: Column) -> Column:
    """A double as plain decimal text with all its digits and no exponent (`231434741.27`, not `2.3143474127E8`)."""
    return F.regexp_replace(F.call_function("format_number", x, F.lit("0.0" + "#" * 339)), ",", "")


def merge_attributes(ids: DataFrame, properties: DataFrame, metrics: DataFrame) -> DataFrame:
    """One ordered attribute bag per listed resource: properties by position, then stats by position.

    `ord` numbers the combined items from 0. A listed resource with neither side keeps one row
    with NULL ord, name and value; resources that are not listed are left out. The join asks for a
    merge: the items are many times larger than the shuffled replies that their size is guessed from.
    """
    from pyspark.sql import Window

    items = (properties.select("resource_id", F.lit(0).alias("side"), "pos", "name", "value")
             .unionByName(metrics.select("resource_id", F.lit(1).alias("side"), "pos", "name",
                                         decimal_text(F.col("value")).alias("value"))))
    w = Window.partitionBy("resource_id").orderBy("side", "pos")
    ordered = items.withColumn("ord", (F.row_number().over(w) - 1).cast("int")).drop("side", "pos")
    resources = ids.select("resource_kind", "resource_id").distinct()
    return (resources.join(ordered.hint("merge"), "resource_id", "left")
                     .select("resource_kind", "resource_id", "ord", "name", "value"))
