"""Batch jobs that read zones or files from the given paths, write their outputs, and report row counts."""
