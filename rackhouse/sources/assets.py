"""Pages of the asset-management API: view catalogue and drifting nested records.

Records of one view do not share a fixed schema: keys come and go, nest, or change type. Records
stay VARIANT values until a job projects them. Their key paths are found by exploding objects level
by level; the number of levels comes from one aggregate of the merged variant schema, so the plan
is built once and runs as a single distributed job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackhouse.sources.landing import latest_per_target, usable_replies

MOST_COLUMNS = 2000  # of a flattened table


def asset_records(pages: DataFrame) -> DataFrame:
    """One row per record of every usable data page: (view_name, skip, pos, record_id, record).

    A page (view, skip) landed more than once counts once: the latest `fetched_at`, then the largest
    `page_id`. Failed pages add nothing; records repeated inside pages stay repeated. `record_id`
    is the record's Asset_ID, or its App_ID when it has none, as text.
    """
    usable = usable_replies(pages.where(F.col("endpoint") == "data"))
    latest = latest_per_target(usable, ["view_name", "skip"], ["fetched_at", "page_id"])
    recs = latest.select("view_name", "skip",
                         F.posexplode(F.try_variant_get("v", "$.data", "array<variant>")).alias("pos", "record"))
    rid = F.coalesce(F.try_variant_get("record", "$.Asset_ID", "string"),
                     F.try_variant_get("record", "$.App_ID", "string"))
    return recs.select("view_name", "skip", F.col("pos").cast("int").alias("pos"), rid.alias("record_id"), "record")


def view_catalog(pages: DataFrame) -> DataFrame:
    """The `viewName` of every item of the latest usable catalogue reply (NULL when absent)."""
    usable = usable_replies(pages.where(F.col("endpoint") == "views"))
    latest = latest_per_target(usable, ["endpoint"], ["fetched_at", "page_id"])
    items = latest.select(F.explode(F.try_variant_get("v", "$.data", "array<variant>")).alias("item"))
    return items.select(F.try_variant_get("item", "$.viewName", "string").alias("view_name"))


def _object_depth(schema: str | None) -> int:
    """Deepest nesting of OBJECT types in a variant schema string such as `OBJECT<a: OBJECT<b: INT>>`."""
    if not schema:
        return 0
    depth = best = 0
    stack: list[bool] = []
    i = 0
    while i < len(schema):
        if schema.startswith("OBJECT<", i):
            stack.append(True)
            depth += 1
            best = max(best, depth)
            i += len("OBJECT<")
            continue
        ch = schema[i]
        if ch == "<":
            stack.append(False)
        elif ch == ">" and stack:
            if stack.pop():
                depth -= 1
        i += 1
    return best


def key_paths(records: DataFrame, id_cols: list[str], value_col: str = "record") -> DataFrame:
    """Every dotted key path of every record that leads to a scalar, a list or a null.

    Rows are `id_cols`, `path` (array of keys), `leaf` (VARIANT) and `leaf_type` (its variant
    schema). Empty objects contribute no path; lists are leaves, not descended into.
    """
    merged = records.agg(F.schema_of_variant_agg(F.col(value_col))).first()[0]
    levels = max(_object_depth(merged), 1)
    frontier = records.select(*id_cols, F.array().cast("array<string>").alias("path"), F.col(value_col).alias("node"))
    leaves = []
    for _ in range(levels):
        kind = F.schema_of_variant("node")
        is_object = kind.startswith("OBJECT<")
        leaves.append(frontier.where(~is_object & (F.size("path") > 0)))
        children = frontier.where(is_object).select(
            *id_cols, "path", F.explode(F.try_variant_get("node", "$", "map<string,variant>")).alias("k", "node"))
        frontier = children.select(*id_cols, F.concat("path", F.array("k")).alias("path"), "node")
    leaves.append(frontier)
    out = reduce(DataFrame.unionByName, leaves)
    return out.select(*id_cols, "path", F.col("node").alias("leaf"), F.schema_of_variant("node").alias("leaf_type"))


def value_at(record: Column, path: list[str], target: str) -> Column:
    """The value at a list of keys as `target`, or NULL. Keys may hold any characters."""
    node = record
    for key in path[:-1]:
        node = F.try_element_at(F.try_variant_get(node, "$", "map<string,variant>"), F.lit(key))
    leaf = F.try_element_at(F.try_variant_get(node, "$", "map<string,variant>"), F.lit(path[-1]))
    if any("'" in key for key in path):
        return leaf if target == "variant" else F.try_variant_get(leaf, "$", target)
    return F.try_variant_get(record, "$" + "".join(f"['{key}']" for key in path), target)


def _spark_type(types: set[str]) -> str:
    kinds = {t.split("(")[0].split("<")[0] for t in types} - {"VOID"}
    if not kinds:
        return "string"
    if kinds & {"ARRAY", "OBJECT", "VARIANT"}:
        return "json" if kinds <= {"ARRAY", "OBJECT"} else "string"
    if kinds <= {"TINYINT", "SMALLINT", "INT", "BIGINT"}:
        return "bigint"
    if kinds <= {"TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "DOUBLE", "FLOAT"}:
        return "double"
    if kinds == {"BOOLEAN"}:
        return "boolean"
    return "string"


def column_paths(records: DataFrame, value_col: str = "record", most: int | None = None) -> list[tuple[list[str], set[str]]]:
    """The key paths that become columns, in order, each with the types of its values.

    Where keys are data, such as one per server, there can be any number of paths. If there are more than
    `most`, objects are left whole from the deepest level at which the rest fits; the driver never holds more.
    """
    most = most or MOST_COLUMNS
    paths, depth = key_paths(records.select(value_col), [], value_col), 2**31 - 1
    while True:
        whole = F.when(F.size("path") > depth, "OBJECT<>").otherwise(F.col("leaf_type"))
        found = (paths.groupBy(F.slice("path", 1, depth).alias("path")).agg(F.collect_set(whole).alias("types"))
                 .limit(most + 1).collect())
        if len(found) <= most:
            return sorted((row["path"], set(row["types"])) for row in found)
        if depth == 1:
            raise ValueError(f"records have more than {most} different keys")
        depth = min(depth, paths.agg(F.max(F.size("path"))).first()[0]) - 1


def flatten_records(records: DataFrame, id_cols: list[str] | None = None, value_col: str = "record",
                    text_paths: tuple[str, ...] = ()) -> DataFrame:
    """Nested records as flat columns named `a.b.c`, one per key path found in any record.

    A path absent from a record is NULL. Column types follow the values: integers as BIGINT, other
    numbers as DOUBLE, lists as JSON text, anything mixed as text. Paths in `text_paths` are always
    text (versions stored as numbers keep their digits, `7.10` stays apart from `7.1`), and each has
    a column even if no record holds it. Of names that differ only in case, the first is kept. Of records with
    very many different keys, deep objects stay whole, as JSON text (see `column_paths`).
    """
    id_cols = id_cols or []
    cols, taken = [], {c.lower() for c in id_cols}
    for path, types in column_paths(records, value_col):
        name = ".".join(path)
        target = "string" if name in text_paths else _spark_type(types)
        if name.lower() in taken:
            continue
        taken.add(name.lower())
        if target == "json":
            c = F.to_json(value_at(F.col(value_col), path, "variant"))
        else:
            c = value_at(F.col(value_col), path, target)
        cols.append(c.alias(name))
    cols += [F.lit(None).cast("string").alias(name) for name in text_paths if name.lower() not in taken]
    return records.select(*id_cols, *cols)


def record_field(path: list[str], target: str = "string", value_col: str = "record") -> Column:
    """One field of a nested record, by key path."""
    return value_at(F.col(value_col), path, target)
