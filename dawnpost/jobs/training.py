"""Model training and scoring jobs for the input tables.

A job loads the latest model saved in its folder. If none exists, or `refit` is set, it first fits
a new model and saves it there.
"""

import uuid
from collections.abc import Callable
from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from dawnpost import scratch
from dawnpost.models import rhythms, task_done, task_project, tracked_time, work_label
from dawnpost.models.linear import LinearModel
from dawnpost.models.task_project import ProjectModel
from dawnpost.operators.activity import daily_tracked_time
from dawnpost.operators.days import located_users, today
from dawnpost.sources.folders import HadoopDirectory
from dawnpost.sources.outputs import OutputTable
from dawnpost.sources.tables import Tables


def _get_or_fit_model_path(
    spark: SparkSession,
    model_folder: str,
    refit: bool,
    fit_and_save: Callable[[str], None],
) -> str:
    """Return the latest model's path, fitting one if needed. Partially saved models are ignored."""
    folder = HadoopDirectory(spark, model_folder)
    name = None if refit else folder.read_last("*.fitted")
    if name is None:
        name = f"fit-{uuid.uuid4().hex[:8]}"
        fit_and_save(f"{model_folder}/{name}")
        folder.create(f"{len(folder.matching('*.fitted')) + 1:08d}.fitted", name)
    return f"{model_folder}/{name}"


def predict_work_label(
    spark: SparkSession, input_folder: str, model_folder: str, refit: bool = False
) -> DataFrame:
    """Classify every task as work or non-work."""
    tables = Tables(spark, input_folder)
    tasks = scratch.checkpoint(work_label.examples(tables.tasks, tables.task_labels))
    path = _get_or_fit_model_path(
        spark, model_folder, refit, lambda dest: work_label.fit(tasks).save(dest)
    )
    return work_label.score(PipelineModel.load(path), tasks)


def suggest_task_project(
    spark: SparkSession, input_folder: str, model_folder: str, refit: bool = False
) -> DataFrame:
    """Suggest one of the user's current projects for every task."""
    tables = Tables(spark, input_folder)
    tasks = scratch.stage(task_project.examples(tables.tasks, tables.projects))
    path = _get_or_fit_model_path(
        spark, model_folder, refit, lambda dest: ProjectModel.fit(tasks).save(dest)
    )
    return ProjectModel.load(spark, path).suggest(tasks, tables.projects)


def predict_task_done(
    spark: SparkSession,
    as_of: datetime,
    input_folder: str,
    model_folder: str,
    refit: bool = False,
) -> DataFrame:
    """Predict the completion probability of each task on every user's agenda."""
    tables = Tables(spark, input_folder)
    tasks = scratch.checkpoint(task_done.build_examples(tables, today(tables, as_of)))
    path = _get_or_fit_model_path(
        spark, model_folder, refit, lambda dest: task_done.fit(tasks).save(spark, dest)
    )
    return task_done.score(LinearModel.load(spark, path), tasks)


def predict_tracked_time(
    spark: SparkSession,
    first: date,
    last: date,
    input_folder: str,
    model_folder: str,
    refit: bool = False,
) -> DataFrame:
    """Predict daily tracked time from `first` to `last`. Training uses the days before `first`."""
    tables = Tables(spark, input_folder)
    daily_totals = daily_tracked_time(tables.activity_log, located_users(tables))
    examples = scratch.checkpoint(tracked_time.examples(daily_totals, first, last))
    path = _get_or_fit_model_path(
        spark,
        model_folder,
        refit,
        lambda dest: tracked_time.fit(examples, first).save(spark, dest),
    )
    return tracked_time.predict(LinearModel.load(spark, path), examples, first)


def cluster_daily_rhythms(
    spark: SparkSession, input_folder: str, rhythms_folder: str
) -> DataFrame:
    """Recluster users by hourly activity, and overwrite the table of mean cluster profiles."""
    tables = Tables(spark, input_folder)
    profiles = scratch.checkpoint(
        rhythms.build_hourly_profiles(tables.activity_log, located_users(tables))
    )
    assignments = rhythms.assign_clusters(rhythms.fit(profiles), profiles)
    centroid_table = OutputTable(spark, rhythms_folder)
    centroid_table.replace(rhythms.mean_profiles(assignments))
    return rhythms.with_distances(assignments, centroid_table.read())
