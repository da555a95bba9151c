"""tollgate: device subscription, entitlement and billing jobs on Apache Spark.

Every job is a function of DataFrames (or of a table folder) that returns a
DataFrame.  Nothing is collected to the driver; changes return the next table
instead of mutating storage, and event feeds are settled in ``seq`` order with
replays removed.
"""

DEFAULT_AS_OF = "2026-06-15 00:00:00"
DEFAULT_BASE_URL = "http://localhost:5173"

__all__ = ["DEFAULT_AS_OF", "DEFAULT_BASE_URL"]
