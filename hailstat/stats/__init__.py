"""Statistical inference on Spark: designs, least squares, GLMs, absorbed effects, tests."""
