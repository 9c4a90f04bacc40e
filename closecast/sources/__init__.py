"""Readers and writers for input tables, output files, upsert tables and text formats."""
