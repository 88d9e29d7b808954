"""Declared schemas, table readers and file sources and sinks."""
