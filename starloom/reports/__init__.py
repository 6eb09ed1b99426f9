"""Read-only reports on the warehouse and on the attempt log."""
