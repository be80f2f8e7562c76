"""Telling from its text whether a task is work, with naive Bayes over hashed words."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, isnotnull

from dawnpost.functions.words import words
from dawnpost.models import holdout
from dawnpost.operators.tasks import TASK_KEY, with_label_flag

# Hashing fixes the model's size, however many different words there are.
_NUM_HASH_FEATURES = 1 << 18
# Every task sends a full vector of counts per class to be merged, so their number is bounded.
_MAX_FITTING_TASKS = 512


def examples(tasks: DataFrame, task_labels: DataFrame) -> DataFrame:
    """Every task once, with its `words`, its `split`, and `is_work` if it has any known label."""
    distinct = tasks.select(*TASK_KEY, "content", "label_ids").distinct()
    return with_label_flag(distinct, task_labels).select(
        *TASK_KEY,
        holdout.split(isnotnull("has_label"), otherwise="unlabelled").alias("split"),
        col("has_label").alias("is_work"),
        words(col("content")).alias("words"),
    )


def fit(tasks: DataFrame) -> PipelineModel:
    """Learn from the training examples."""
    seen = tasks.where(holdout.is_train()).select(col("is_work").cast("long"), "words")
    # A prior count of one per class keeps both classes in the model even if one was never seen.
    prior = tasks.sparkSession.range(2, numPartitions=1).withColumn("words", array())
    stages = [
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        NaiveBayes(labelCol="is_work", smoothing=0.05),
    ]
    return Pipeline(stages=stages).fit(seen.union(prior).coalesce(_MAX_FITTING_TASKS))


def score(model: PipelineModel, tasks: DataFrame) -> DataFrame:
    """The examples with `work_score`, the estimated probability that each is work."""
    work_score = vector_to_array(col("probability"))[1].alias("work_score")
    return model.transform(tasks).select(*TASK_KEY, "split", "is_work", work_score)
