"""hailstat: ride-hailing analytics on Spark.

Wrangling (dedup of the raw feed, validated joins, grouped summaries, ranking,
reshaping, calendar resampling) and statistical inference (least squares with
classical, HC and clustered errors, absorbed fixed effects, logit, probit,
A/B tests, difference-in-differences and disparity audits), written as plain
functions over Spark DataFrames.  Every pass over rows runs on Spark; only
k-by-k summaries reach the driver.
"""

__version__ = "0.1.0"
