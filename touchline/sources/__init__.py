"""Readers and writers: loaded tables, landed payloads, CSV and Parquet exchange, and the shared work folder."""
