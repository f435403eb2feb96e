"""Build a validated star schema and reports from retail transactions with Apache Spark."""

__version__ = "0.1.0"
