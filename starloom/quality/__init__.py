"""Data quality checks for the log, the delivered files and the place dimension."""
