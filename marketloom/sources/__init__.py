"""Readers and writers for tables with declared schemas, raw CSV files and updatable tables."""
