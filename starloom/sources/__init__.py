"""Sources and sinks: Parquet folders, delivered CSV files, databases and the table store."""
