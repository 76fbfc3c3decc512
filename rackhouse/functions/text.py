"""Name, address and version cleaning on text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def short_hostname(c: str | Column) -> Column:
    """Text before the first dot: `h1.corp.example.test` gives `h1`."""
    return F.substring_index(_col(c), ".", 1)


def last_list_item(c: str | Column, sep: str = ",") -> Column:
    """Text after the last separator, untrimmed: `10.0.0.1, 10.0.0.2` gives ` 10.0.0.2`."""
    return F.substring_index(_col(c), sep, -1)


def host_from_label(c: str | Column) -> Column:
    """Short host of a label such as `product 7.1 on host.domain`: last word, then before its first dot."""
    return short_hostname(F.substring_index(_col(c), " ", -1))


def short_version(c: str | Column) -> Column:
    """Major.minor of a version text: `19.3.0.0` gives `19.3`, `7.10.2` gives `7.10`, `19` stays."""
    return F.substring_index(_col(c), ".", 2)


def whitespace_tokens(c: str | Column) -> Column:
    """Tokens separated by runs of Unicode white space; NULL stays NULL, blank gives an empty array."""
    return F.regexp_extract_all(_col(c), F.lit(r"(?U)\S+"), 0)
