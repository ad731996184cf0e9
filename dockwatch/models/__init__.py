"""Statistical models of damage, trained and applied on Spark."""
