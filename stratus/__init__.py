"""stratus: Spark-native cleansing and star-schema loading of hourly station readings.

The package is a set of DataFrame-to-DataFrame operators (``stratus.operators``),
column functions (``stratus.functions``), readers and writers (``stratus.sources``),
composed jobs (``stratus.plans``) and Structured Streaming jobs (``stratus.streaming``).
Every job is a lazy Spark plan built from built-in expressions, so the same code runs on
one machine or on a cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
