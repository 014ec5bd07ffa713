"""Ingestion of staged files into the typed bronze table, and audits of the source data."""
