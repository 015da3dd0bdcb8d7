"""Typed readers, ingest validation and table sinks."""
