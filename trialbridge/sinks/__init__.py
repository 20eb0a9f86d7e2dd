"""Sinks: CSV run folders, append-only ledgers and cursor tables, request bodies
and partition-parallel delivery."""
