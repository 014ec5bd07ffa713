"""Taxi trip analytics on Spark: bronze, silver and gold tables and fare models from staged files."""
