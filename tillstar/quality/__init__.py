"""Data quality checks, implemented as queries because Parquet does not enforce constraints."""
