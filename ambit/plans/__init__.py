"""Named queries: functions of ``(spark, data_dir)`` that bind operators to tables and parameters.

For a module ``x.py``, ``x_sql.py`` holds the equivalent DuckDB reference queries. They are used
only by the tests and are deliberately naive: they compare all pairs and sort whole tables.
"""
