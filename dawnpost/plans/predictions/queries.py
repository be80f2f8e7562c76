"""Queries that return model predictions alongside the ground truth for evaluation."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dawnpost.jobs import training
from dawnpost.plans.defaults import AS_OF, FIRST_PREDICTED_DAY, LAST_PREDICTED_DAY
from dawnpost.scratch import new_folder


def predict_work_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each task is work-related, based on its text."""
    return training.predict_work_label(spark, data_dir, new_folder(spark, "model"))


def suggest_task_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest one of the user's projects for each task. Mainly useful for unassigned tasks."""
    return training.suggest_task_project(spark, data_dir, new_folder(spark, "model"))


def predict_task_done(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict the probability of same-day completion for each agenda task."""
    return training.predict_task_done(
        spark, as_of, data_dir, new_folder(spark, "model")
    )


def predict_tracked_time(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_PREDICTED_DAY,
    end_date: date = LAST_PREDICTED_DAY,
) -> DataFrame:
    """Backtest per-user tracked time over a date range, predicting each day from earlier days."""
    return training.predict_tracked_time(
        spark, start_date, end_date, data_dir, new_folder(spark, "model")
    )


def cluster_daily_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four daily activity patterns, such as early riser or night owl."""
    return training.cluster_daily_rhythms(spark, data_dir, new_folder(spark, "model"))
