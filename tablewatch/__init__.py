"""tablewatch: column profiling, schema-drift detection and alerting on Spark.

Every operator is a function from DataFrames to a lazy DataFrame built from
Spark's built-in functions, so Catalyst can prune, push down and fuse the
plan. Only sinks, jobs and streaming queries run actions.
"""

__version__ = "0.1.0"
