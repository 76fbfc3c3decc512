"""The search index against a plain search of every cell."""

import re

from rackhouse.operators import search
from rackhouse.plans.nightly import published_search
from rackhouse.sinks.publish import replace_table

CELLS = ["APP1.corp.test", "app12", "app1-old", "app1, app1 and APP1", "x_app1", None, "", "web é1", "web é1", "é1", "a b, c", "(a b, c)",
         "za b, c", "??", "app1 ??x", "1.5\\E", "(", "[\"app1\", \"db\\n7\"]", "db\n7", "app\u0661", "app", "app1\u00b2", "A B, C" * 3]
NAMES = ["app1", "app1", None, "", "é1", "web é1", "a b, c", "??", "(", "app", "1", "\\e", "5\\e", "db", "db\n7", "none", "?"]


def test_mentions_match_a_plain_search(spark, scratch):
    rows = [(cell, CELLS[-i], i) for i, cell in enumerate(CELLS)]
    tables = {"one": rows, "two": rows[:9] * 2}
    for name, found in tables.items():
        replace_table(spark.createDataFrame(found, "`a.b` string, text string, n int"), f"{scratch}/{name}")
    got = published_search(spark, spark.createDataFrame([(n,) for n in NAMES], "name string"), scratch, list(tables)).collect()
    expected = {}
    for name in set(filter(None, NAMES)):
        for table, found in tables.items():
            for at, column in enumerate(("a.b", "text")):
                # A digit or letter of any script, a hyphen or an underscore continues a word.
                part = r"[^\W\u00b2]"
                hits = sum(bool(re.search(f"(?<!{part})(?<!-){re.escape(name)}(?!{part}|-)", (row[at] or "").lower())) for row in found)
                if hits:
                    expected[name, table, column] = hits
    assert {(r["name"], r["table"], r["column"]): r["rows"] for r in got} == expected and len(got) == len(expected)


def test_search_of_empty_tables(spark):
    cells = search.text_cells({"t": spark.createDataFrame([], "a string, b int")})
    names = spark.createDataFrame([("x",)], "name string")
    assert search.mentions(names, cells, search.word_postings(cells)).count() == 0
