"""Batch jobs that modify stored tables. Each job commits its changes atomically."""
