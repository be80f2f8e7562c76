"""Suggest one of a user's projects for a task, using word-to-project association rules.

The model consists of three tables. `by_name` maps words to project names across all users, which
helps users with little history; `by_user` maps words to a user's own projects, which covers names
unique to that user; and `popularity` scores each project by usage. Rules must meet a minimum
confidence, which avoids comparing a task with all of its user's projects.
"""

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    log1p,
    lower,
    min_by,
    struct,
    trim,
    try_divide,
)

from dawnpost import scratch
from dawnpost.functions.columns import union_by_name
from dawnpost.functions.words import words
from dawnpost.models import holdout
from dawnpost.operators.tasks import PROJECT_KEY, TASK_KEY
from dawnpost.session import run_concurrently
from dawnpost.skew import first_per_key, join_aggregated

# Minimum rule confidence: the fraction of a word's tasks that belong to the target.
_MIN_SHARE = 0.01
# Minimum factor by which a word must raise the odds of a project name. This filters out generic
# words like "check", which co-occur with every name.
_MIN_LIFT = 2
# Pseudocount added to each word's total to down-weight rare words.
_SMOOTHING = 3
# Weights of the per-user and popularity scores, relative to a weight of 1 for the name score.
_USER_WEIGHT = 0.25
_POPULARITY_WEIGHT = 0.03


def _to_integer_score(value: Column) -> Column:
    """Scale a score to an integer so that sums do not depend on aggregation order."""
    return (value * 1e6).cast("long").alias("points")


def _project_names(projects: DataFrame) -> DataFrame:
    name = lower(trim(coalesce("project_name", lit(""))))
    return projects.select(*PROJECT_KEY, name.alias("name"))


def examples(tasks: DataFrame, projects: DataFrame) -> DataFrame:
    """Return deduplicated tasks with their `words`, `split` and project `name`, if known."""
    distinct_tasks = tasks.select(*TASK_KEY, "project_id", "content").distinct()
    return distinct_tasks.join(_project_names(projects), PROJECT_KEY, "left").select(
        *TASK_KEY,
        holdout.split(isnotnull("name"), otherwise="unfiled").alias("split"),
        "project_id",
        "name",
        words(col("content")).alias("words"),
    )


def _odds(probability: Column) -> Column:
    return try_divide(probability, 1 - probability)


def _association_rules(
    word_counts: DataFrame, key_cols: list[str], target_col: str
) -> DataFrame:
    counts = word_counts.groupBy(*key_cols, target_col).agg(
        F.sum("count").alias("count")
    )
    totals = word_counts.groupBy(*key_cols).agg(F.sum("count").alias("total"))
    confidence = col("count") / (col("total") + _SMOOTHING)
    rules = join_aggregated(counts, totals, key_cols).where(confidence >= _MIN_SHARE)
    return rules.select(*key_cols, target_col, confidence.alias("share"))


@dataclass(frozen=True)
class ProjectModel:
    by_name: DataFrame
    by_user: DataFrame
    popularity: DataFrame

    @classmethod
    def fit(cls, tasks: DataFrame) -> "ProjectModel":
        """Fit the model on the training split."""
        train = tasks.where(holdout.is_train())
        task_words = train.withColumn("word", explode("words"))
        word_counts = scratch.checkpoint(
            task_words.groupBy(*PROJECT_KEY, "name", "word").count()
        )

        confidence = col("share")
        prior = col("count") / max(train.count(), 1)
        has_min_lift = _odds(confidence) >= _MIN_LIFT * _odds(prior)
        by_name = join_aggregated(
            _association_rules(word_counts, ["word"], "name"),
            train.groupBy("name").count(),
            ["name"],
        )
        by_user = _association_rules(word_counts, ["user_id", "word"], "project_id")
        popularity = _to_integer_score(_POPULARITY_WEIGHT * log1p(count("*")))
        return cls(
            by_name=by_name.where(has_min_lift).select(
                "word", "name", _to_integer_score(confidence)
            ),
            by_user=by_user.select(
                *PROJECT_KEY, "word", _to_integer_score(_USER_WEIGHT * confidence)
            ),
            popularity=train.groupBy(*PROJECT_KEY).agg(popularity),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProjectModel":
        return cls(
            *(spark.read.parquet(f"{path}/{table.name}") for table in fields(cls))
        )

    def save(self, path: str) -> None:
        writes = (
            partial(getattr(self, table.name).write.parquet, f"{path}/{table.name}")
            for table in fields(self)
        )
        run_concurrently(self.by_name.sparkSession, *writes)

    def suggest(self, tasks: DataFrame, projects: DataFrame) -> DataFrame:
        """Return a `suggested_project_id` for each example whose user has at least one project.

        Falls back to the user's most used project when no rule matches.
        """
        task_cols = [*TASK_KEY, "split", "filed_under"]
        tasks = tasks.withColumnRenamed("project_id", "filed_under").select(
            *task_cols, "words"
        )
        task_words = tasks.select(*task_cols, explode("words").alias("word"))
        projects = scratch.stage(
            _project_names(projects)
            .join(self.popularity, PROJECT_KEY, "left")
            .fillna(0, ["points"])
        )
        popularity_order = [desc("points"), "project_id"]
        top_per_user = first_per_key(projects, ["user_id"], popularity_order)
        top_per_name = first_per_key(
            projects, ["user_id", "name"], popularity_order
        ).drop("points")

        candidate_scores = union_by_name(
            join_aggregated(
                task_words.join(self.by_name, "word"), top_per_name, ["user_id", "name"]
            ),
            task_words.join(self.by_user, ["user_id", "word"]),
            join_aggregated(
                tasks, top_per_user.withColumn("points", lit(0)), ["user_id"]
            ),
        )
        best_project = min_by(
            "project_id", struct(-col("votes") - col("points"), "project_id")
        )
        return (
            candidate_scores.groupBy(*task_cols, "project_id")
            .agg(F.sum("points").alias("votes"))
            .join(projects, PROJECT_KEY)
            .groupBy(*task_cols)
            .agg(best_project.alias("suggested_project_id"))
            .withColumnRenamed("filed_under", "project_id")
        )
