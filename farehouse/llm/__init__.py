"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. ``queries`` runs each operator on stored tables.
"""
