"""Fare model training, scoring and evaluation."""
