"""Queries for local day bounds, calendars and meetings."""
