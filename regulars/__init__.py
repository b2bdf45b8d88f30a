"""Customer-retention analytics on Spark.

From a table of food-delivery orders and a table of customer labels, the
package audits and profiles the data, builds one feature row per customer,
ranks features by variance and trains a class-balanced ensemble of random
forests that predicts which customers will order again.  Every step is a
DataFrame or MLlib job, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["schemas", "session"]
