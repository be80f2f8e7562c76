"""Train/test split that holds out some tasks for model evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def split(is_labelled: Column, otherwise: str) -> Column:
    """Assign labelled tasks to `test` (every fifth id) or `train`, and the rest to `otherwise`."""
    is_test = col("task_id") % 5 == 0
    return when(~is_labelled, otherwise).when(is_test, "test").otherwise("train")


def is_train() -> Column:
    return col("split") == "train"
