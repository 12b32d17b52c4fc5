"""Models trained on historical observations. Each is fitted on Spark, saved, and applied in a separate step."""
