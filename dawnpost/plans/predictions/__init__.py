"""Queries for model training and inference."""
