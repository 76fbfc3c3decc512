"""Tag lists stored as JSON text, turned into `<category-name>` items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_tags(c: str | Column) -> Column:
    """`<category-name>` per item of a JSON array of objects, or NULL when the text is unusable.

    Usable means a JSON array (so `{}` is not) whose items are all objects carrying both keys.
    A JSON null value prints as `None`. `[]` gives an empty array.
    """
    text = F.col(c) if isinstance(c, str) else c
    items = F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")

    def has(x: Column, key: str) -> Column:
        return F.try_variant_get(x, f"$.{key}", "variant").isNotNull()

    def label(x: Column, key: str) -> Column:
        return F.coalesce(F.try_variant_get(x, f"$.{key}", "string"), F.lit("None"))

    usable = items.isNotNull() & F.forall(items, lambda x: has(x, "category") & has(x, "name"))
    tags = F.transform(items, lambda x: F.concat(F.lit("<"), label(x, "category"), F.lit("-"),
                                                 label(x, "name"), F.lit(">")))
    return F.when(usable, tags)


def tag_text(tags: str | Column) -> Column:
    """The tag list as compact JSON text, or `none` when there is no usable list."""
    t = F.col(tags) if isinstance(tags, str) else tags
    return F.coalesce(F.to_json(t), F.lit("none"))
