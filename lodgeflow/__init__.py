"""lodgeflow: a Spark-native warehouse and analytics library for a rental marketplace.

It loads listings, listing attributes, bookings and viewing events, checks and
cleans them, builds a curated star schema and computes the marketplace's
business metrics, all as DataFrame plans that Spark optimizes and distributes.
"""

__version__ = "0.1.0"
