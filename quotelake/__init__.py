"""quotelake: daily market price bars to an analytics-ready data lake, on Spark.

Loads open/high/low/close/volume bars for any number of symbols incrementally into a raw
(bronze) layer, cleans them into a silver layer, computes technical indicators into a gold
layer and publishes the dimension and the three layers as Parquet.
"""

__version__ = "0.1.0"
