"""Search for names in the text cells of many tables, through a stored inverted index.

The index has one posting for each different word of each different cell text, with the number of rows that
hold it. A word is a longest run of letters, digits, hyphens and underscores; any other character is a word by
itself. A name is looked up under its longest word. If it consists of that word alone, the posting is the
answer; only for other names are the cells under the word read and compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rackhouse.operators.reshape import q

IN_WORD = r"[\p{L}\p{Nd}_-]"
WORDS = rf"(?s){IN_WORD}+|[^\p{{L}}\p{{Nd}}_-]"


def words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)))


def text_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, text, rows, cell): every different text of every text column, in lower case, with its rows."""
    def of(name: str, table: DataFrame) -> DataFrame:
        columns = [f.name for f in table.schema.fields if isinstance(f.dataType, StringType)]
        found = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.lower(q(c)).alias("text")) for c in columns]))
        return table.select(F.lit(name).alias("table"), found.alias("at")).select("table", "at.column", "at.text")

    every = reduce(DataFrame.union, [of(name, table) for name, table in tables.items()]).where("text <> ''")
    return (every.groupBy("table", "column", "text").agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("cell", F.unhex(F.md5(F.concat_ws("\0", "table", "column", "text")))))


def word_postings(cells: DataFrame) -> DataFrame:
    """(word, table, column, rows, cell) for every different word of every cell of `text_cells`."""
    return cells.select(F.explode(words(F.col("text"))).alias("word"), "table", "column", "rows", "cell")


def mentions(names: DataFrame, cells: DataFrame, postings: DataFrame) -> DataFrame:
    """(name, table, column, rows): in how many rows a cell holds each name as a whole, not as part of a word.

    `names` has lower-case names in `name`; repeated, null and empty ones change nothing.
    """
    # The longest word, and of several the first.
    longest = F.reduce(words(F.col("name")), F.lit(""), lambda best, w: F.when(F.length(w) > F.length(best), w).otherwise(best))
    wanted = names.where("name <> ''").select("name").distinct().withColumn("word", longest)
    found = postings.join(wanted, "word")
    single = F.col("name") == F.col("word")
    is_word = F.col("name").rlike(f"^{IN_WORD}+$")
    alone = found.where(single & is_word).select("name", "table", "column", "rows")
    quoted = F.concat(F.lit("\\Q"), F.replace("name", F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    whole = F.concat(F.lit(f"(?<!{IN_WORD})"), quoted, F.lit(f"(?!{IN_WORD})"))
    compared = (found.where(~(single & is_word)).select("name", "cell").join(cells, "cell").where(F.rlike("text", whole))
                     .select("name", "table", "column", "rows"))
    return alone.union(compared).groupBy("name", "table", "column").agg(F.sum("rows").alias("rows"))
