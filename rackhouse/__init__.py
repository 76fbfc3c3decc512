"""rackhouse: Spark jobs that turn landed infrastructure-inventory payloads into published tables.

Raw replies of monitoring, asset, backup and storage APIs land as tables of bodies or text lines.
The jobs here parse them with Spark's built-in JSON, XML and CSV functions, reshape, enrich and
reconcile them, and publish full-refresh snapshots.
"""
