"""Land-record and address-vacancy analytics on Apache Spark.

The package loads manifest-listed fixed-width and CSV exports into typed
tables, collapses quarterly address snapshots into one row per address and
into histories of unchanged state, normalises addresses and links them to
parcels, geocodes incrementally against lookup tables, and answers the
analytical questions built on those tables. Every operator is a DataFrame
transformation made of Spark's own functions, so Catalyst plans it and the
work scales with the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
