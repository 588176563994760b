"""Marketplace analytics on Spark.

Cleans the raw tables of an online marketplace (orders, items, payments,
reviews, products, customers, sellers and zip-code geolocation) into typed
core tables, builds an item-level sales mart with delivery delay and
seller-to-customer distance, and scores sellers, products and customers from
0 to 100 with percent ranks, weights and named tiers.

Every operator is a function from DataFrames to a DataFrame, so Catalyst
plans each job as a whole: filters and column pruning reach the Parquet scans,
joins on order keys share one partitioning, and no Python runs per row.
"""

__version__ = "0.1.0"
