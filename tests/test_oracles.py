import math
import os

import duckdb
import pytest

from rackhouse import oracles

TABLES = ["monitor_replies", "asset_pages", "backup_servers", "backup_replies", "backup_reports", "backup_report_lines",
          "nas_export_lines", "nas_master", "storage_replies", "san_master", "client_report_lines", "lifecycle_sheets"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracles.ORACLE_SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expect = _rows(con.execute(oracles.ORACLE_SQL[name]).fetchall())
    got = _rows(oracles.jobs()[name](spark, base).collect())
    assert got == expect
