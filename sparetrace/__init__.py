"""sparetrace: spare-part traceability and early-failure analytics on Apache Spark.

The library reconstructs the journeys of service parts from an inventory ledger,
repair orders and failure records, reports routes, dwell times, returns and
repairs, turns journeys into feature tables and trains Spark ML models on them.
Every job is a DataFrame-to-DataFrame transformation over all parts at once.
"""

__version__ = "0.2.0"
