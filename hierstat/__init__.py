"""hierstat: block-wise regression analytics on Spark.

The package profiles survey and assessment tables, summarizes them, fits
least-squares models in cumulative blocks of predictors from one distributed
aggregation per model, checks the model assumptions and prepares publication
tables and chart series. Every operator takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
