"""End-to-end batch jobs: subsetting, full loads and incremental warehouse updates."""
