"""Comparison operators built from Spark DataFrame operations."""
