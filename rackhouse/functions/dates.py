"""Dates written in mixed formats and lifecycle offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats tried in order: ISO with time, ISO date, then day-first. The order is fixed, so the
# result of a row never depends on which rows come before it.
DEFAULT_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd/MM/yyyy")


def parse_mixed_timestamp(c: str | Column, formats: tuple[str, ...] = DEFAULT_FORMATS) -> Column:
    """The first format that parses the whole text, read in the session time zone; otherwise NULL.

    Impossible dates such as 31/02/2020, blanks and words give NULL.
    """
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    parsed = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*parsed)


def expiry_date(c: str | Column, years: int = 5) -> Column:
    """Add calendar years keeping the time of day; 29 February becomes 28 February."""
    return (F.col(c) if isinstance(c, str) else c) + F.make_ym_interval(F.lit(years), F.lit(0))
