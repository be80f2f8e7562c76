"""Batch jobs that read an input folder, write output tables and are safe to interrupt and rerun."""
