"""Queries that build, publish and archive digest messages."""
