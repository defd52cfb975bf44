"""Readers and writers for input tables, raw files, partitioned zones, the catalog and CSV exports."""
