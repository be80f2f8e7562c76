"""Readers for stored tables and raw service responses, and storage for job output tables."""
