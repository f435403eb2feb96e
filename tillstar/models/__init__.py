"""Customer and demand models, trained on the star schema with Spark."""
