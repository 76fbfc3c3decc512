"""Delimited text landed one line per row, each file (or report, or sheet) with its own header.

Files of one feed disagree on column order and set, so a line is read against the header of its
own file: both are parsed by Spark's CSV parser (RFC-4180 quoting, `""` inside quotes), then each
wanted name picks the value at that name's position in the file's header. Lines meet their header in
one join keyed by file: adaptive execution broadcasts the header side only when its measured size
allows, and otherwise splits the lines of a very large file over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell texts that the spreadsheet reader of the original feeds treats as missing (pandas defaults).
SPREADSHEET_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _csv_options(sep: str) -> dict:
    return {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def max_fields(lines: DataFrame, *, sep: str = ",", line_no: str = "line_no", header_line: int = 0) -> int:
    """Upper bound on the number of fields of any header line (one small aggregate over headers)."""
    n = (lines.where(F.col(line_no) == header_line)
              .agg(F.max(F.size(F.split(F.col("line"), "\\" + sep if sep in ".|^$*+?()[]{}\\" else sep))))
              .first()[0])
    return max(int(n or 1), 1)


def parse_fields(line: Column, n: int, sep: str = ",", null_tokens: tuple[str, ...] = ()) -> Column:
    """The fields of one delimited line as an array of `n` strings (NULL if missing or one of `null_tokens`)."""
    schema = ", ".join(f"f{i} string" for i in range(n))
    parsed = F.from_csv(line, schema, _csv_options(sep))
    fields = [parsed[f"f{i}"] for i in range(n)]
    return F.array(*[F.when(~f.isin(*null_tokens), f) if null_tokens else f for f in fields])


def header_names(lines: DataFrame, file_cols: list[str], *, sep: str = ",", line_no: str = "line_no",
                 header_line: int = 0, n: int | None = None) -> DataFrame:
    """Distinct header names over all files, in order of first appearance (file, then position)."""
    n = n or max_fields(lines, sep=sep, line_no=line_no, header_line=header_line)
    hdr = (lines.where(F.col(line_no) == header_line)
                .select(*file_cols, F.posexplode(parse_fields(F.col("line"), n, sep)).alias("pos", "name"))
                .where(F.col("name").isNotNull()))
    return hdr.groupBy("name").agg(F.min(F.struct(*file_cols, "pos")).alias("first")).orderBy("first")


def delimited_records(lines: DataFrame, file_cols: list[str], columns: list[str] | None = None, *,
                      sep: str = ",", line_no: str = "line_no", header_line: int = 0,
                      null_tokens: tuple[str, ...] = ("",), keep: list[str] | None = None,
                      files: DataFrame | None = None) -> DataFrame:
    """Parse data lines into one string column per header name.

    `file_cols` identify a file; its line `header_line` is its header and later non-blank lines are
    data. `columns` are the names to return (default: every name any header carries, in order of
    first appearance); a name absent from a file's header is NULL for its lines. Cells equal to one
    of `null_tokens` become NULL. `keep` lists extra input columns to carry along (`line_no` is
    always kept). `files` limits the result to the files it lists by `file_cols` and adds its other
    columns to their rows; it joins the headers, so that lines still take part in one join only.
    """
    n = max_fields(lines, sep=sep, line_no=line_no, header_line=header_line)
    if columns is None:
        columns = [r["name"] for r in header_names(lines, file_cols, sep=sep, line_no=line_no,
                                                   header_line=header_line, n=n).collect()]
    keep = [c for c in (keep or []) if c not in file_cols and c != line_no]
    # Each name's position is looked up once per header. Done per line, the code of a row grows so large with
    # the columns that the JVM no longer compiles it.
    places = [F.array_position("_hdr", F.lit(c)).cast("int").alias(f"_at{i}") for i, c in enumerate(columns)]
    headers = (lines.where(F.col(line_no) == header_line)
                    .select(*file_cols, parse_fields(F.col("line"), n, sep).alias("_hdr")).select(*file_cols, *places))
    about = []
    if files is not None:
        about = [c for c in files.columns if c not in file_cols]
        headers = headers.join(files, file_cols)
    data = (lines.where((F.col(line_no) > header_line) & (F.trim(F.col("line")) != ""))
                 .select(*file_cols, line_no, *keep, parse_fields(F.col("line"), n, sep, null_tokens).alias("_vals")))
    # A struct as key makes Spark shuffle both sides here even if the headers were joined before; only
    # then can adaptive execution split the lines of one file.
    file = F.struct(*file_cols)
    joined = data.withColumn("_file", file).join(headers.withColumn("_file", file).drop(*file_cols), "_file")

    cells = [F.get("_vals", F.col(f"_at{i}") - 1).alias(c) for i, c in enumerate(columns)]
    return joined.select(*file_cols, line_no, *keep, *about, *cells)
