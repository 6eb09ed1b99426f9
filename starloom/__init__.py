"""Starloom loads logs of TV connection attempts into a star schema on Spark and reports on it."""
