"""Jobs and reports, each exposed as a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a directory of ``<table>.parquet`` tables and is treated as read-only. Jobs that
write use a temporary store in the shared scratch directory, so they can be run against real
tables without modifying them.

Each module has a ``<module>_sql`` counterpart with reference queries in plain DuckDB SQL. The
tests compare the results of the two.
"""
