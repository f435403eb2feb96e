"""Readers and writers for input tables, CSV, sample directories, databases and scratch storage."""
