"""Queries on open and completed tasks."""
