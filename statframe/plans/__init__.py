"""Ready-made jobs over the measurement, event-log and customer-activity tables.

Every job is a function ``(spark, folder) -> DataFrame`` where ``folder``
holds the tables as ``<name>.parquet``.
"""
