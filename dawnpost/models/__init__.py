"""Models trained on the tables. Each is fitted on Spark, saved, and applied as a table job."""
