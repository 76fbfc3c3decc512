"""Unit conversion and rounding of size and usage figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size unit letters of the NAS exports and their power of 1024 (case-sensitive: b k M G T P).
UNIT_POWERS = {"b": 0, "k": 1, "M": 2, "G": 3, "T": 4, "P": 5}

TIB = 1024.0 ** 4


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: str | Column) -> Column:
    """Numeric text or numbers as DOUBLE; anything non-numeric becomes NULL."""
    return _col(c).try_cast("double")


def round_half_even(c: str | Column, places: int) -> Column:
    """Column rounding as `rint(x * 10^n) / 10^n`: halves go to the even neighbour of the scaled value."""
    factor = float(10 ** places)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)


def scale(c: str | Column, divisor: float, places: int | None = None) -> Column:
    """Divide a numeric (or numeric-text) column by `divisor`, optionally rounding half to even."""
    out = to_double(c) / F.lit(float(divisor))
    return out if places is None else round_half_even(out, places)


def unit_to_tb(size: str | Column, unit: str | Column, places: int = 2, strict: bool = False) -> Column:
    """A size given with a per-row unit letter, in TiB rounded to `places` decimals.

    The rounding is decimal rounding of the exact binary value (2.675 gives 2.67). An unknown unit
    or a non-numeric size gives NULL, or raises when `strict` is set.
    """
    factors = F.create_map(*[x for k, p in UNIT_POWERS.items() for x in (F.lit(k), F.lit(1024.0 ** p))])
    factor = F.try_element_at(factors, _col(unit))
    value = to_double(size)
    if strict:
        factor = F.when(factor.isNull() & _col(unit).isNotNull(),
                        F.raise_error(F.concat(F.lit("unknown size unit: "), _col(unit)))).otherwise(factor)
    tb = (value * factor) / F.lit(TIB)
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", tb, F.lit(pattern)).try_cast("double")


def remaining_capacity(capacity_gb: str | Column, usage_gb: str | Column, legacy: bool = False) -> Column:
    """Free disk in TiB from capacity and usage in GiB, rounded to 2 places.

    `legacy` reproduces the older formula that subtracted the usage already converted to TiB from
    the capacity in GiB, kept for comparison with earlier published tables.
    """
    cap, use = to_double(capacity_gb), to_double(usage_gb)
    if legacy:
        return round_half_even((cap - round_half_even(use / F.lit(1024.0), 2)) / F.lit(1024.0), 2)
    return round_half_even((cap - use) / F.lit(1024.0), 2)
