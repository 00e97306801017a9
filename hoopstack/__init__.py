"""hoopstack: season-level basketball statistics on Spark.

Builds a warehouse of dimension and fact tables from raw statistics,
joins it into a labelled award dataset, trains and evaluates a random
forest of award vote share with MLlib, and runs reports and data checks
over the same tables, in batch or as streams.
"""

__version__ = "0.1.0"
