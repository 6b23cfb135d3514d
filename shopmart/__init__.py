"""Commerce analytics on Spark.

Cleans a shop's raw customers, products, orders and order lines, builds a star
schema (customer, product and date dimensions and an order fact), reports on
segments, categories, cohorts and funnels, keeps type-2 customer history, loads
order changes incrementally, streams feeds into tables and runs data-quality
checks.  Every job is a composition of DataFrame operations, so Catalyst plans
it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
