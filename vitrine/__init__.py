"""vitrine: Spark-native analytics for an online jewellery shop.

Raw daily sales exports and a catalog export become a pseudonymized star
schema (orders, order lines, products), checked for quality and reported on
through plain DataFrame functions. Every function takes and returns Spark
DataFrames, so the same code runs on a laptop and on a large cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
