"""airspark: air-quality reading analytics on Spark.

Loads hourly pollutant readings, joins them to station and pollutant
dimensions, and produces peak, yearly-average and daily colour-level reports,
reading labels, trends, rank correlations, weekday/weekend comparisons,
data-quality checks and per-series forecasts, all as lazy DataFrame plans.
"""

__version__ = "0.1.0"
