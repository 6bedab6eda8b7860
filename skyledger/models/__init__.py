"""Statistical models of the daily facts, fitted with Spark aggregations and Spark ML."""
