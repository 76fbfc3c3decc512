"""Replies of the backup reporting API: XML node and report replies, and downloaded CSV reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackhouse import settings
from rackhouse.sources.delimited import delimited_records

_CORRUPT = "_corrupt_record"


def parse_xml(body: Column, schema: str) -> Column:
    """The XML body parsed with `schema`, plus a `_corrupt_record` field set when it is malformed.

    Malformed replies therefore yield NULL fields instead of failing the job.
    """
    return F.from_xml(body, f"{schema}, {_CORRUPT} string", {"columnNameOfCorruptRecord": _CORRUPT})


def xml_well_formed(body: Column) -> Column:
    """Whether a body is well-formed XML (NULL bodies are not)."""
    return body.isNotNull() & parse_xml(body, "_unused string")[_CORRUPT].isNull()


def xml_node_ids(replies: DataFrame) -> DataFrame:
    """(fleet, server, node_id) for every `node` of each successful node reply; one node or many."""
    nodes = replies.where((F.col("call") == "nodes") & (F.col("status") == 200))
    parsed = nodes.select("fleet", "server", parse_xml(F.col("body"), "node array<struct<id:string>>").alias("x"))
    return (parsed.select("fleet", "server", F.explode("x.node").alias("n"))
                  .select("fleet", "server", F.col("n.id").alias("node_id"))
                  .where(F.col("node_id").isNotNull()))


def xml_report_links(replies: DataFrame, ok_status: int = 201) -> DataFrame:
    """(reply_id, fleet, server, node_id, link) for report replies that were accepted and carry a link."""
    reports = replies.where((F.col("call") == "report") & (F.col("status") == ok_status))
    parsed = reports.select("reply_id", "fleet", "server", "node_id",
                            parse_xml(F.col("body"), "link string").alias("x"))
    return (parsed.select("reply_id", "fleet", "server", "node_id", F.col("x.link").alias("link"))
                  .where(F.col("link").isNotNull()))


def report_rows(reports: DataFrame, lines: DataFrame, columns: list[str] = settings.BACKUP_REPORT_COLUMNS,
                ok_status: int = 200) -> DataFrame:
    """Job rows of every successfully downloaded report, aligned by header name.

    Each row carries its report's `report_id`, `fleet`, `queried_server` and `attempt`. Cells stay
    text; empty cells are NULL. Lines of reports that did not download give no rows.
    """
    ok = (reports.where(F.col("status") == ok_status)
                 .select("report_id", "fleet", F.col("server").alias("queried_server"), "attempt"))
    rows = delimited_records(lines, ["report_id"], columns, files=ok)
    return rows.select("report_id", "fleet", "queried_server", "attempt", "line_no", *columns)
