"""Column functions: unit scaling, rounding, name and version cleaning, dates and tag text.

All are compositions of Spark built-ins, so they stay inside whole-stage code generation.
"""

from rackhouse.functions.dates import expiry_date, parse_mixed_timestamp
from rackhouse.functions.nested import serialize_nested
from rackhouse.functions.tags import format_tags, tag_text
from rackhouse.functions.text import (host_from_label, last_list_item, short_hostname, short_version,
                                      whitespace_tokens)
from rackhouse.functions.units import (remaining_capacity, round_half_even, scale, to_double, unit_to_tb)

__all__ = [
    "expiry_date", "parse_mixed_timestamp", "serialize_nested", "format_tags", "tag_text",
    "host_from_label", "last_list_item", "short_hostname", "short_version", "whitespace_tokens",
    "remaining_capacity", "round_half_even", "scale", "to_double", "unit_to_tb",
]
