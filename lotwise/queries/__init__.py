"""Predefined queries. Each takes a session and a folder of `<table>.parquet` tables, and returns a DataFrame.

Queries that only read the star schema also accept a warehouse location. Queries that write never modify the
folder: they use a temporary warehouse under `spark.checkpoint.dir`, which exists until the application ends.
"""

from lotwise.queries import analytics, batches, reports, sheets, streams, warehouse

MODULES = (sheets, warehouse, batches, reports, analytics, streams)
