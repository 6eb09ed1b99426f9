"""Reusable DataFrame operators for building loads and reports."""
