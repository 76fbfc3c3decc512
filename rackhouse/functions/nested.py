"""Serialising nested values so every published column is scalar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType


def serialize_nested(df: DataFrame) -> DataFrame:
    """Turn every array, map, struct or variant column into JSON text; NULL stays NULL."""
    from rackhouse.operators.reshape import q

    nested = (ArrayType, MapType, StructType, VariantType)
    return df.select([
        F.to_json(q(f.name)).alias(f.name) if isinstance(f.dataType, nested) else q(f.name)
        for f in df.schema.fields
    ])
