"""Models that train and score as Spark jobs."""
