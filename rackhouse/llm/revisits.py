"""Resolve not-modified revisit records of a web archive to the full response they repeat.

A revisit record says that a page had not changed since an earlier capture, so its body was not stored.
Each one is matched to the latest earlier full response of the same canonical URL, an as-of join. The
match counts only if the validators that both carry (entity tag, modification time, payload digest)
agree. The resolved record takes the stored response's headers, updated with those that a not-modified
reply may change.

The as-of join sorts all records by URL and time across partitions and looks back within each partition.
Only one row per URL and partition is needed to carry a response over a partition's edge, so a URL with
a third of all captures is split like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackhouse.session import checkpoint_dir

# Headers that a not-modified reply may update.
PERMITTED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """A URL without fragment, default port, `www.`, trailing slash and upper case in scheme and host; http equals https."""
    parts = [F.regexp_extract(url, r"^\s*(?i:https?)://([^/?#]*)([^?#]*)(\?[^#]*)?", i) for i in (1, 2, 3)]
    host = F.regexp_replace(F.regexp_replace(F.lower(parts[0]), r":(80|443)$", ""), r"^www\.", "")
    plain = F.concat(host, F.regexp_replace(parts[1], "/+$", ""), F.regexp_replace(parts[2], r"^\?$", ""))
    return F.when(parts[0] == "", F.trim(url)).otherwise(plain)


def lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that repeat then, the last in sorted order counts."""
    entries = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"]))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per revisit record: record_id, url, captured_at, response_id, outcome and headers.

    `records` has record_id, kind ('response' or 'revisit'), url, captured_at, status, headers (a map)
    and digest; other columns are ignored. A full response is one with status 200. `outcome` is
    'resolved', 'validator_mismatch' (response_id is then null) or 'no_response'; headers are null
    unless resolved. A response counts as earlier if its time is, or at equal times if it is a response:
    a revisit may be stamped with the second of the capture it repeats. Ties between responses go to the
    larger record_id. Revisits without URL or time have no response. Repeated rows are each resolved.
    """
    checkpoint_dir(records.sparkSession)
    headers = lower_keys(F.col("headers"))
    known = records.select("record_id", "kind", "url", "captured_at", canonical_url(F.col("url")).alias("target"), "digest", headers.alias("headers"),
                           ((F.col("kind") == "response") & (F.col("status") == 200)).alias("full"))
    known = known.where((F.col("kind") == "revisit") | F.coalesce("full", F.lit(False)))
    usable = known.where("target is not null and captured_at is not null")
    order = [F.col("captured_at"), F.col("full").desc(), F.col("record_id")]
    placed = (usable.repartitionByRange("target", *order).withColumn("part", F.spark_partition_id()).checkpoint())
    response = F.when(F.col("full"), F.struct("record_id", "digest", "headers"))
    within = Window.partitionBy("part", "target").orderBy(*order)
    looked_back = placed.withColumn("response", F.last(response, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)))

    # At most one row per URL and partition: the response that later partitions continue with.
    lasts = (placed.groupBy("target", "part").agg(F.max_by(response, F.when(F.col("full"), F.struct("captured_at", "record_id"))).alias("last")))
    carried = (lasts.withColumn("carried", F.last("last", ignorenulls=True).over(
        Window.partitionBy("target").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
        .where("carried is not null").select("target", "part", "carried"))
    found = (looked_back.where("kind = 'revisit'").join(carried, ["target", "part"], "left")
             .withColumn("response", F.coalesce("response", "carried")))
    missing = known.where("kind = 'revisit' and (target is null or captured_at is null)")
    found = found.select("record_id", "url", "captured_at", "digest", "headers", "response").unionByName(
        missing.select("record_id", "url", "captured_at", "digest", "headers"), allowMissingColumns=True)

    agrees = lambda mine, theirs: F.coalesce(mine == theirs, F.lit(True))
    tag = lambda held: F.regexp_replace(held["etag"], "^W/", "")
    valid = (agrees(F.col("digest"), F.col("response.digest")) & agrees(tag(F.col("headers")), tag(F.col("response.headers")))
             & agrees(F.col("headers")["last-modified"], F.col("response.headers")["last-modified"]))
    outcome = F.when(F.col("response").isNull(), "no_response").when(valid, "resolved").otherwise("validator_mismatch")
    news = F.map_filter("headers", lambda name, value: name.isin(*PERMITTED_HEADERS) & value.isNotNull())
    merged = F.map_concat(F.map_filter("response.headers", lambda name, _: ~F.map_contains_key(news, name)), news)
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", F.when(F.col("outcome") == "resolved", F.col("response.record_id")).alias("response_id"),
        "outcome", F.when(F.col("outcome") == "resolved", merged).alias("headers"))
