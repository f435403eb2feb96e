"""Build, store and query the star schema."""
