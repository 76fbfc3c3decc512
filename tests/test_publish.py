import pytest
from pyspark.sql import functions as F

from rackhouse.sinks.publish import read_published, replace_table, sql_over_tables


def test_replace_table_round_trip_and_repeat(spark, scratch):
    df = spark.createDataFrame([(1, "a", 1.5), (2, "b", None)], "id bigint, s string, x double")
    out = replace_table(df, f"{scratch}/t", lookup_key="id")
    assert sorted(map(tuple, out.collect())) == [(1, "a", 1.5), (2, "b", None)]
    assert dict(out.dtypes) == {"id": "bigint", "s": "string", "x": "double"}
    replace_table(df, f"{scratch}/t")
    assert read_published(spark, f"{scratch}/t").count() == 2


def test_failed_write_keeps_previous_table(spark, scratch):
    replace_table(spark.createDataFrame([(1,)], "v int"), f"{scratch}/t")
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("v"))
    with pytest.raises(Exception):
        replace_table(bad, f"{scratch}/t")
    assert [r.v for r in read_published(spark, f"{scratch}/t").collect()] == [1]


def test_sql_over_published_tables_leaves_other_views_alone(spark, scratch):
    replace_table(spark.createDataFrame([(1,), (5,), (9,)], "v int"), f"{scratch}/t")
    spark.range(7).createOrReplaceTempView("t")
    out = sql_over_tables(spark, {"t": f"{scratch}/t"}, "SELECT count(*) AS n FROM t WHERE v >= :lo", {"lo": 5})
    assert out.first().n == 2
    assert spark.table("t").count() == 7
    spark.catalog.dropTempView("t")
