"""Queries on the raw service responses."""
