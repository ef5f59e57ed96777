"""DataFrame transformations, grouped by domain.

Each module ends with its queries: functions that take ``(spark, data_dir)`` and apply a
transformation to the tables in a data directory.
"""
