"""Sinks: publishing full-refresh snapshots and querying published tables."""
