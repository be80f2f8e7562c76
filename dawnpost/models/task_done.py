"""Predict at the start of the day which agenda tasks will be completed that day."""

import math

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    log1p,
    zeroifnull,
)

from dawnpost.models import holdout
from dawnpost.models.linear import LinearModel
from dawnpost.operators.completions import timed_completions
from dawnpost.operators.days import Days
from dawnpost.operators.tasks import TASK_KEY, days_overdue, due_tasks, with_projects
from dawnpost.skew import join_aggregated
from dawnpost.sources.tables import Tables

FEATURES = [
    "due_today",
    "due_tomorrow",
    "lateness",
    "is_work",
    "is_filed",
    "task_ticks",
    "pace",
]


def build_examples(tables: Tables, days: Days) -> DataFrame:
    """Return agenda tasks with their features as of the start of the day and the `done` label."""
    completed_at = col("completed_utc")
    completions = (
        days.attach(timed_completions(tables.completions, "task_id"), "d0", "d1")
        .where(completed_at < col("d1"))
        .select(*TASK_KEY, (completed_at < col("d0")).alias("is_past"))
    )
    per_task = completions.groupBy(*TASK_KEY).agg(
        count_if("is_past").alias("n_task_ticks"),
        bool_or(~col("is_past")).alias("done"),
    )
    per_user = completions.groupBy("user_id").agg(
        count_if("is_past").alias("n_user_ticks")
    )
    agenda_tasks = with_projects(
        due_tasks(tables.tasks, tables.task_labels, days), tables.projects
    )

    overdue_days = days_overdue()
    features = {
        "due_today": overdue_days == 0,
        "due_tomorrow": overdue_days < 0,
        "lateness": log1p(greatest(overdue_days, lit(0))),
        "is_work": col("section") == "work",
        "is_filed": isnotnull("project_name"),
        "task_ticks": log1p(zeroifnull("n_task_ticks")),
        "pace": log1p(zeroifnull("n_user_ticks")),
    }
    enriched = join_aggregated(
        agenda_tasks.join(per_task, TASK_KEY, "left"), per_user, ["user_id"], "left"
    )
    return enriched.select(
        *TASK_KEY,
        "section",
        holdout.split(lit(True), otherwise="train").alias("split"),
        coalesce("done", lit(False)).alias("done"),
        *(features[name].cast("double").alias(name) for name in FEATURES),
    )


def fit(tasks: DataFrame) -> LinearModel:
    """Fit a logistic regression on the training split.

    If either class is absent, return an intercept-only model with the smoothed log-odds.
    """
    train = tasks.where(holdout.is_train())
    n_done, n_open = train.select(count_if("done"), count_if(~col("done"))).first()
    if not n_done or not n_open:
        return LinearModel(math.log((n_done + 1) / (n_open + 1)), {})
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-3)
    labelled = train.withColumn("label", col("done").cast("double"))
    return LinearModel.fit(estimator, labelled, FEATURES)


def score(model: LinearModel, tasks: DataFrame) -> DataFrame:
    """Add `done_score`, the predicted completion probability, and drop the feature columns."""
    return tasks.withColumn("done_score", 1 / (1 + exp(-model.output()))).drop(
        *FEATURES
    )
