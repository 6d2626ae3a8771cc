"""tidemark: e-commerce transaction and clickstream analytics on Spark.

The library loads date ranges of raw shop exports through stage, bronze,
silver and gold layers, profiles and reconciles them, and computes
return-adjusted sales reports. Every function takes and returns Spark
DataFrames; only the modules under ``tidemark.plans`` and
``tidemark.streaming`` write to storage.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
