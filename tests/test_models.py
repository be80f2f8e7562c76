"""Test model quality on held-out data, absence of data leakage, and reproducibility."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import isnull

from dawnpost.jobs import training
from dawnpost.models import tracked_time
from dawnpost.plans.catalogue import queries
from dawnpost.plans.definitions import build_definition_sql
from dawnpost.plans.predictions import queries as predictions
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    write_tables,
)

MODELS = queries("predictions")


def compute_auc(pdf, label_col, score_col):
    positive = pdf[label_col].astype(bool)
    n_positive = positive.sum()
    n_negative = (~positive).sum()
    rank_sum = pdf[score_col].rank()[positive].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


def test_work_label_model_meets_auc_threshold(spark, sample_dir):
    scored = predictions.predict_work_label(spark, sample_dir).toPandas()
    assert scored.work_score.between(0, 1).all()
    assert (scored.is_work.isna() == (scored.split == "unlabelled")).all()
    assert compute_auc(scored[scored.split == "test"], "is_work", "work_score") > 0.78


def test_project_suggestions_beat_most_frequent_baseline(spark, sample_dir):
    tasks = predictions.suggest_task_project(spark, sample_dir).toPandas()
    user_projects = set(
        connect_duckdb(sample_dir)
        .sql("SELECT user_id, project_id FROM projects")
        .fetchall()
    )
    assert set(zip(tasks.user_id, tasks.suggested_project_id)) <= user_projects

    train = tasks[tasks.split == "train"]
    test = tasks[tasks.split == "test"]
    most_frequent = train.groupby("user_id").project_id.agg(
        lambda ids: ids.mode().min()
    )
    baseline = (test.project_id == test.user_id.map(most_frequent)).mean()
    assert (test.project_id == test.suggested_project_id).mean() > baseline + 0.25


def test_task_done_model_meets_auc_threshold_and_is_calibrated(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored = predictions.predict_task_done(spark, data_dir)
    expected = connect_duckdb(data_dir).sql(f"""
        SELECT user_id, task_id, section, count(completion_id) > 0
        FROM ({build_definition_sql("due_task_lists")}) JOIN ({build_definition_sql("day_bounds")}) USING (user_id)
        LEFT JOIN ({build_definition_sql("local_completions")}) USING (user_id, task_id, local_date)
        GROUP BY ALL
    """)
    assert_same_rows(
        collect_sorted_rows(scored, "user_id", "task_id", "section", "done"),
        expected.fetchall(),
    )
    test = scored.where("split = 'test'").toPandas()
    assert compute_auc(test, "done", "done_score") > 0.7
    assert abs(test.done_score.mean() - test.done.mean()) < 0.02


def test_tracked_time_model_beats_seasonal_naive_baseline(spark, sample_dir):
    daily = (
        connect_duckdb(sample_dir)
        .sql(build_definition_sql("daily_tracked_time"))
        .fetchall()
    )
    totals = {(user, day.toordinal()): seconds for user, _, day, seconds in daily}
    error = baseline_error = 0
    days = predictions.predict_tracked_time(spark, sample_dir).collect()
    for user, day, actual, predicted in days:
        assert actual == totals.get((user, day.toordinal()), 0) and predicted >= 0
        error += abs(actual - predicted)
        baseline_error += abs(actual - totals.get((user, day.toordinal() - 7), 0))
    assert error < 0.85 * baseline_error


def test_rhythm_clusters_are_compact_and_converged(spark, sample_dir):
    users = (
        predictions.cluster_daily_rhythms(spark, sample_dir)
        .toPandas()
        .set_index("user_id")
    )
    seconds = np.zeros((len(users), 24))
    hourly = connect_duckdb(sample_dir).sql(f"""
        SELECT user_id, hour(timezone(tz, timezone('UTC', ts_utc))), sum(seconds)
        FROM ({build_definition_sql("local_spans")})
        GROUP BY ALL
    """)
    for user, hour, total in hourly.fetchall():
        seconds[users.index.get_loc(user), hour] = total
    profiles = seconds / seconds.sum(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[users.cluster_id == n].mean(axis=0) for n in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)

    assert (users.tracked_seconds == seconds.sum(axis=1)).all()
    assert (users.peak_hour == seconds.argmax(axis=1)).all()
    assert (users.cluster_id == distances.argmin(axis=1)).all()
    assert np.allclose(users.distance, distances.min(axis=1))
    assert users.distance.sum() < 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write synthetic data with known patterns, plus duplicate, null-text and invalid rows.

    Invoice tasks are labelled as work, belong to project 1 and are completed. Rose tasks are
    non-work, belong to project 2 and stay open. Each user tracks time at one of four hours, on
    weekdays only.
    """
    users, noon = range(1, 13), predictions.AS_OF
    tasks, completions, log = [], [], []
    for user in users:
        for task in range(0, 30, 2):
            tasks.append(
                (user, task, 1, f"Send INVOICE {task}", None, noon.date(), [1, None])
            )
            overdue_date = noon.date() - timedelta(days=20)
            tasks.append(
                (user, task + 1, 2, "water the roses 🌹", None, overdue_date, [2, 2])
            )
            completions.append((user, task, task, 1, None, noon, noon))
        tasks += [
            (user, 100, None, "invoice"),
            (user, 101, 77, "Roses"),
            (user, 102, None, None),
        ]
        for day in range(28):
            start = datetime(2024, 2, 12, 6 * (user % 4)) + timedelta(days=day)
            seconds = 600 * user if start.weekday() < 5 else -1
            log += [
                (user, start, "edit", seconds, start),
                (user, start, None, 5000, start),
            ]
        log.append((user, datetime(2024, 2, 12, 23), "mail", user * user, noon))
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        users=[(user, None, None, "Home") for user in users],
        locations=[(user, "Home", 1, None, None, "UTC") for user in users],
        projects=[
            (u, *project)
            for u in users
            for project in [(1, "Billing"), (2, f"Plot {u}")]
        ],
        task_labels=[
            (user, *label) for user in users for label in [(1, "Work"), (2, "work")]
        ],
        tasks=tasks + tasks[::3],
        completions=completions * 2,
        activity_log=log + log[::3],
    )


def test_task_models_learn_synthetic_patterns(spark, planted_dir):
    work_rows = (
        predictions.predict_work_label(spark, planted_dir)
        .where("split = 'test'")
        .collect()
    )
    assert work_rows and all((row.work_score > 0.5) == row.is_work for row in work_rows)

    done_rows = (
        predictions.predict_task_done(spark, planted_dir)
        .where("split = 'test'")
        .collect()
    )
    assert done_rows and all(abs(row.done_score - row.done) < 0.1 for row in done_rows)

    suggestions_df = predictions.suggest_task_project(spark, planted_dir).where(
        "split != 'train'"
    )
    for task, project in collect_sorted_rows(
        suggestions_df, "task_id", "suggested_project_id"
    ):
        assert project == 1 + task % 2


def test_time_models_learn_synthetic_patterns(spark, planted_dir):
    days = predictions.predict_tracked_time(spark, planted_dir).collect()
    assert len(days) == 12 * 7
    assert all(abs(day.predicted_seconds - day.actual_seconds) < 60 for day in days)

    clusters_df = predictions.cluster_daily_rhythms(spark, planted_dir)
    expected = [(user, 6 * (user % 4), user % 4) for user in range(1, 13)]
    assert (
        collect_sorted_rows(clusters_df, "user_id", "peak_hour", "cluster_id")
        == expected
    )


@pytest.fixture(scope="module")
def other_answers_dir(awkward_rows, tmp_path_factory):
    """Write the edge-case tables in reverse row order, with altered targets for held-out tasks."""
    tables = {name: rows[::-1] for name, rows in awkward_rows.items()}
    tables["tasks"] = [
        (
            (user, task, 3, *rest, [1])
            if task % 5 == 0
            else (user, task, project, *rest, labels)
        )
        for user, task, project, *rest, labels in tables["tasks"]
    ]
    return write_tables(tmp_path_factory.mktemp("other_answers"), **tables)


@pytest.mark.parametrize(
    ("name", "output"),
    [
        ("predict_work_label", "work_score"),
        ("suggest_task_project", "suggested_project_id"),
    ],
)
def test_held_out_targets_do_not_leak(
    spark, awkward_dir, other_answers_dir, name, output
):
    original_df, modified_df = (
        MODELS[name](spark, path) for path in (awkward_dir, other_answers_dir)
    )
    assert original_df.where(isnull(output)).isEmpty()
    key_cols = ["user_id", "task_id"]
    assert collect_sorted_rows(original_df, *key_cols, output) == collect_sorted_rows(
        modified_df, *key_cols, output
    )


def test_same_day_data_does_not_leak_into_predictions(
    spark, awkward_dir, awkward_rows, tmp_path
):
    # User 5's time zone is UTC, and task IDs divisible by five are held out.
    noon = predictions.AS_OF
    extra_rows = {
        "completions": [
            (5, 9000 + task, task, 1, "", noon, noon) for task in (0, 5, 10, 15)
        ],
        "activity_log": [(5, noon, "extra", 9999, noon)],
    }
    modified_tables = {
        name: rows[::-1] + extra_rows.get(name, [])
        for name, rows in awkward_rows.items()
    }
    modified_dir = write_tables(tmp_path, **modified_tables)
    target_cols = {
        "predict_task_done": "done",
        "predict_tracked_time": "actual_seconds",
    }
    for name, target_col in target_cols.items():
        original_df, modified_df = (
            MODELS[name](spark, path) for path in (awkward_dir, modified_dir)
        )
        assert collect_sorted_rows(original_df) != collect_sorted_rows(modified_df)
        assert collect_sorted_rows(original_df.drop(target_col)) == collect_sorted_rows(
            modified_df.drop(target_col)
        )


def test_clusters_do_not_depend_on_row_order(spark, awkward_dir, other_answers_dir):
    original_df = predictions.cluster_daily_rhythms(spark, awkward_dir)
    assert collect_sorted_rows(original_df) == collect_sorted_rows(
        predictions.cluster_daily_rhythms(spark, other_answers_dir)
    )


def test_saved_model_is_reused_until_refit(spark, sample_dir, tmp_path):
    new_tasks = [
        (1, 1, None, "Approve payroll"),
        (1, 2, None, "approve PAYROLL"),
        (1, 3),
    ]
    unlabelled_dir = write_tables(tmp_path / "new", tasks=new_tasks)
    model_dir = str(tmp_path / "model")
    training.predict_work_label(spark, sample_dir, model_dir)

    def predict_scores(refit):
        scored = training.predict_work_label(spark, unlabelled_dir, model_dir, refit)
        return [
            score for _, score in collect_sorted_rows(scored, "task_id", "work_score")
        ]

    first_score, second_score, null_text_score = predict_scores(refit=False)
    assert first_score == second_score > 0.6 > null_text_score
    assert predict_scores(refit=True) == pytest.approx([0.5] * 3)


@pytest.mark.parametrize("name", MODELS)
def test_models_handle_minimal_training_data(spark, tmp_path, name):
    noon = predictions.AS_OF
    data_dir = write_tables(
        tmp_path,
        users=[(1, None, None, "Home")],
        locations=[(1, "Home", 1, None, None, "UTC")],
        projects=[(1, 1)],
        task_labels=[(1, 1, "Work")],
        tasks=[(1, task, 1, None, None, noon.date(), [1]) for task in (1, 2)],
        completions=[(1, 1, 1, 1, None, noon, noon)],
        activity_log=[
            (1, noon.replace(month=month, day=1), "edit", 60, noon) for month in (1, 3)
        ],
    )
    rows = MODELS[name](spark, data_dir).collect()
    assert rows and all(np.isfinite(row[-1]) for row in rows)


def test_oldest_history_affects_blend_weights(spark):
    def fit_weights(day_10_seconds):
        start = date(2024, 1, 1)
        totals = [day_10_seconds if n == 10 else 600 + n * n % 170 for n in range(120)]
        days = [(1, start + timedelta(days=n), total) for n, total in enumerate(totals)]
        daily_df = spark.createDataFrame(
            days, "user_id long, local_date date, tracked_seconds long"
        )
        end = start + timedelta(days=120)
        return tracked_time.fit(tracked_time.examples(daily_df, end, end), end).weights

    assert fit_weights(600) != fit_weights(2000)
