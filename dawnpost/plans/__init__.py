"""Predefined queries. Each takes a SparkSession and input directory and returns a flat DataFrame.

Queries that wrap a job write to a new directory under `spark.checkpoint.dir` and return the job's
output. Call the job directly to choose the output directory.
"""
