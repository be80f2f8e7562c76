"""Queries that build the live tables by replaying stored history."""
