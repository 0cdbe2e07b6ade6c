"""Readers and writers for tables, sharded datasets, TFRecord files and versioned tables."""
