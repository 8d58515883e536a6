"""Declared schemas, table readers and the CSV sink/scan."""
