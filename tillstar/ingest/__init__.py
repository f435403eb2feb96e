"""Parsing and profiling of CSV exports stored in a table with one row per file."""
