"""Models trained with Spark ML and Spark aggregations on point-in-time correct features."""
