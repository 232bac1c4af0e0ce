"""courierlens: Spark-native analytics for food-delivery order and courier event feeds.

The package decodes, cleans and lands two event feeds (order lifecycle events and courier GPS
pings), computes event-time window metrics over them as batch or streaming DataFrames, and rolls
those windows up into the figures a delivery operations team watches: revenue, cancellations,
delivery times, fleet health, demand against supply, surge, anomalies and data quality.

Every operator is a function from DataFrames to a DataFrame. Nothing is collected to the driver;
Catalyst plans the work and Spark distributes it.
"""

__version__ = "0.1.0"
