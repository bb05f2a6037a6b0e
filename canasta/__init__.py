"""canasta: delivery-marketplace price comparison on Spark.

The library turns captured storefront text into typed observations of price,
delivery fee, delivery time and promotions, keeps them as keyed snapshots,
checks their quality and compares platforms by product, city and zone.
Every job is a DataFrame-in, DataFrame-out function built from native Spark
expressions, so Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
