"""NAS share jobs against a plain-Python re-computation over the same landed tables."""

import csv
import io
import os
from collections import Counter

import pandas as pd
import pytest

from rackhouse.plans import storage
from rackhouse.sources.delimited import SPREADSHEET_NULL_TOKENS


def _shares(base):
    lines = pd.read_parquet(os.path.join(base, "nas_export_lines.parquet"))
    out = []
    for fid, grp in lines.groupby("file_id"):
        grp = grp.sort_values("line_no")
        header = next(csv.reader(io.StringIO(grp[grp.line_no == 0].line.iloc[0])))
        for _, r in grp[grp.line_no > 0].iterrows():
            if not r.line.strip():
                continue
            cells = next(csv.reader(io.StringIO(r.line)))
            rec = {h: (cells[i] if i < len(cells) and cells[i] not in SPREADSHEET_NULL_TOKENS else None)
                   for i, h in enumerate(header)}
            rec["file_id"] = fid
            out.append(rec)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_share_tokens_and_unmatched_match_python(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    shares = _shares(base)
    expect = Counter()
    for s in shares:
        apps = (s.get("APP-IDs from Share Descriptions") or "").split() or [None]
        clients = (s.get("Clients") or "").split() or [None]
        for a in apps:
            for c in clients:
                expect[(s["file_id"], s.get("Path"), a, c)] += 1
    got = Counter((r.file_id, r.Path, r.app_id, r.client) for r in storage.share_tokens_job(spark, base).collect())
    assert got == expect

    master = pd.read_parquet(os.path.join(base, "nas_master.parquet"))
    known = {p if isinstance(p, str) else None for p in master.path}
    files = {}
    for s in shares:
        files.setdefault(s.get("Path"), set()).add(s["file_id"])
    expect_unmatched = {p: len(f) for p, f in files.items() if p not in known}
    got_unmatched = {r.Path: r.files for r in storage.unmatched_shares_job(spark, base).collect()}
    assert got_unmatched == expect_unmatched
