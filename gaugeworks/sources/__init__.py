"""Readers of measurement data: Parquet tables, raw payloads, CSV snapshots and the REST service."""
