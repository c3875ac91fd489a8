"""eventlake: product-view event analytics on Spark.

Raw topic records are decoded into a bronze table, filtered into silver,
counted per one-minute window into gold, and loaded into serving tables,
with the same DataFrame operators for batch and Structured Streaming input.
"""

__version__ = "0.1.0"
