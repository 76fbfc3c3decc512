import datetime as dt

from pyspark.sql import functions as F

from rackhouse.functions import (expiry_date, format_tags, host_from_label, last_list_item, parse_mixed_timestamp,
                                 remaining_capacity, round_half_even, short_hostname, short_version, tag_text,
                                 unit_to_tb, whitespace_tokens)


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_unit_to_tb(spark):
    df = spark.createDataFrame([("512", "G"), ("1", "P"), ("2.675", "T"), ("1", "K"), ("x", "T"), (None, "T"),
                                ("1024", "GB")], "s string, u string").coalesce(1)
    assert col_values(df, unit_to_tb("s", "u")) == [0.5, 1024.0, 2.67, None, None, None, None]


def test_round_half_even_of_scaled_value(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (0.545,)], "x double").coalesce(1)
    assert col_values(df, round_half_even("x", 2)) == [2.68, 0.12, 0.55]


def test_remaining_capacity_both_formulas(spark):
    df = spark.createDataFrame([("2048", "1024")], "c string, u string")
    assert col_values(df, remaining_capacity("c", "u")) == [1.0]
    assert col_values(df, remaining_capacity("c", "u", legacy=True)) == [2.0]


def test_name_parts(spark):
    df = spark.createDataFrame([("h1.example.test",), ("h1",), (None,)], "n string").coalesce(1)
    assert col_values(df, short_hostname("n")) == ["h1", "h1", None]
    df = spark.createDataFrame([("10.0.0.1, 10.0.0.2",), ("10.0.0.9",)], "n string").coalesce(1)
    assert col_values(df, last_list_item("n")) == [" 10.0.0.2", "10.0.0.9"]
    df = spark.createDataFrame([("Server 7.1 on h1.example.test",), ("ends in space ",), ("plain",), (None,)],
                               "n string").coalesce(1)
    assert col_values(df, host_from_label("n")) == ["h1", "", "plain", None]


def test_short_version(spark):
    df = spark.createDataFrame([("19.3.0.0",), ("19",), ("7.10.2",), ("",), (None,)], "v string").coalesce(1)
    assert col_values(df, short_version("v")) == ["19.3", "19", "7.10", "", None]


def test_mixed_dates_do_not_depend_on_row_order(spark):
    rows = [("03/04/2020",), ("2020-04-03",), ("31/02/2020",), ("",), ("unknown",), ("2020-04-13",)]
    df = spark.createDataFrame(rows, "d string").coalesce(1)
    got = col_values(df, parse_mixed_timestamp("d"))
    assert got == [dt.datetime(2020, 4, 3), dt.datetime(2020, 4, 3), None, None, None, dt.datetime(2020, 4, 13)]
    reversed_df = spark.createDataFrame(rows[::-1], "d string").coalesce(1)
    assert col_values(reversed_df, parse_mixed_timestamp("d")) == got[::-1]


def test_expiry_keeps_time_and_clamps_leap_day(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 2, 29, 10, 0),)], "t timestamp_ntz")
    assert col_values(df, expiry_date("t")) == [dt.datetime(2025, 2, 28, 10, 0)]


def test_format_tags(spark):
    rows = [('[{"category":"env","name":"prod"}]',), ("[]",), ('[{"category":"env"}]',), (None,), ("{}",),
            ('[{"category":"env","name":null}]',), ("[{broken",), (' [{"category":"a","name":"b"},{"name":"c","category":"d"}]',)]
    df = spark.createDataFrame(rows, "t string").coalesce(1)
    tags = format_tags("t")
    got = df.select(tags.alias("tags"), tag_text(tags).alias("text")).collect()
    assert [r.tags for r in got] == [["<env-prod>"], [], None, None, None, ["<env-None>"], None, ["<a-b>", "<d-c>"]]
    assert [r.text for r in got] == ['["<env-prod>"]', "[]", "none", "none", "none", '["<env-None>"]', "none",
                                     '["<a-b>","<d-c>"]']


def test_whitespace_tokens(spark):
    df = spark.createDataFrame([(" a\tb  c ",), ("",), (None,), ("x y",)], "s string").coalesce(1)
    got = col_values(df, whitespace_tokens("s"))
    assert got[:3] == [["a", "b", "c"], [], None]
    assert got[3] == "x y".split()
    assert col_values(df.select(F.lit(1)), F.lit(1)) == [1, 1, 1, 1]
