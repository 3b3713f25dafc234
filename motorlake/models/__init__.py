"""Models that are trained with Spark, persisted, and used to score new rows without retraining."""
