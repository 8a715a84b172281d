"""farelab: ride-fare analytics on Spark.

Loads taxi trips and ride-service price quotes, cleans and samples them,
flattens recorded JSON quote answers into tables, derives features, and
trains, evaluates, saves and applies cross-validated ridge models that
predict fares. Every job is a DataFrame plan (Spark SQL, Spark ML and
Structured Streaming), so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.2.0"
