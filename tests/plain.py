"""Plain-Python versions of the landing rules, to recompute whole results from the landed tables."""

import collections
import csv
import json

import pyarrow.parquet as pq


def landed(folder, name):
    """The rows of a landed table as dictionaries."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def body(reply):
    """The parsed body of a usable reply, else None."""
    try:
        return json.loads(reply["body"]) if reply["status"] == 200 else None
    except (TypeError, ValueError):
        return None


def latest(replies, target, tie):
    """Per target the parsed body of its latest usable reply."""
    found = {}
    for reply in sorted(replies, key=lambda r: (r["fetched_at"], r[tie])):
        parsed = body(reply)
        if parsed is not None:
            found[tuple(reply[c] for c in target)] = parsed
    return found


def files(lines, file_col, sep=","):
    """(file, line number, cells by header name) of every data line; empty cells are None."""
    by_file = collections.defaultdict(dict)
    for line in lines:
        by_file[line[file_col]][line["line_no"]] = line
    for file, own in by_file.items():
        if 0 in own:
            header = next(csv.reader([own[0]["line"]], delimiter=sep))
            for number, line in own.items():
                if number and line["line"].strip(" "):
                    cells = next(csv.reader([line["line"]], delimiter=sep))
                    yield line, {name: cell or None for name, cell in zip(header, cells)}


def counted(rows):
    """Rows as a multiset."""
    return collections.Counter(tuple(row) for row in rows)
