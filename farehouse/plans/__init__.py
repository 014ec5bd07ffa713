"""Batch jobs, with one package per layer or subject area.

In each package, ``queries`` runs the jobs on a directory of exported tables, and ``sql`` provides
independent DuckDB reference queries that the tests compare results against.
"""
