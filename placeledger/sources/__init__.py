"""Readers and writers for typed tables, delimited files, snapshots and databases."""
