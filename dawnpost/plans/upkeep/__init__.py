"""Queries that update and validate the stored tables."""
