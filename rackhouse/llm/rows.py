"""Run a function over Arrow batches of an (id, text) table inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ROWS_AT_A_TIME = 1000  # of a batch, so that few texts are Python objects at once


def in_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, up to `ROWS_AT_A_TIME` at once."""
    return (batch.slice(at, ROWS_AT_A_TIME) for batch in batches for at in range(0, len(batch), ROWS_AT_A_TIME))


def per_batch(rows: DataFrame, function: Callable, added: dict[str, str]) -> DataFrame:
    """Apply `function(first_column, python_values_of_second)` to batches of up to `ROWS_AT_A_TIME` rows.

    It returns the columns of the result: the first column of the kept rows, then those in `added`
    (name to Spark type).
    """
    first = rows.schema.fields[0]
    names = [first.name, *added]
    kinds = [first.dataType.simpleString(), *added.values()]

    def run(batches):
        for batch in in_parts(batches):
            yield pa.RecordBatch.from_arrays(function(batch.column(0), batch.column(1).to_pylist()), names=names)

    return rows.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds)))
