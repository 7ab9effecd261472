"""Models trained with Spark MLlib on historical issues: duration, impact, routing and themes."""
