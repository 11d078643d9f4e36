"""Ball-by-ball cricket analytics on Spark DataFrames.

Operators take and return DataFrames and are built only from Spark's own
expressions, so the same code runs on a laptop or on a cluster.
"""
