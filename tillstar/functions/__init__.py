"""Column expressions for dates, money, aggregates and CSV parsing. All run in the JVM."""
