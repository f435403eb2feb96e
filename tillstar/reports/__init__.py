"""Measures and report tables for the overview, product, customer and channel pages."""
