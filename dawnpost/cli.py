"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from dawnpost import scratch
from dawnpost.functions.instants import to_naive_utc
from dawnpost.jobs import (
    archive,
    erasure,
    follow,
    ingest,
    mail,
    outbox,
    planning,
    search,
    store,
    sync,
    training,
)
from dawnpost.operators.digests import DigestRules
from dawnpost.operators.timeline import Bounds
from dawnpost.plans.catalogue import queries
from dawnpost.session import build_session


def query(
    spark: SparkSession,
    name: str,
    input_folder: str,
    as_of: datetime | None = None,
    runs: Sequence[datetime] | None = None,
    day: date | None = None,
    first: date | None = None,
    last: date | None = None,
    page_bytes: int | None = None,
) -> DataFrame:
    """Run a predefined query. The date options must exactly match those it requires."""
    available_queries = queries()
    if name not in available_queries:
        raise ValueError(
            f"no query {name!r}; there are {', '.join(sorted(available_queries))}"
        )
    query_params = inspect.signature(available_queries[name]).parameters
    date_options = {
        "as_of": as_of,
        "runs": runs,
        "day": day,
        "first": first,
        "last": last,
    }
    for option, value in date_options.items():
        if (option in query_params) != (value is not None):
            verb = "needs" if value is None else "does not take"
            raise ValueError(f"{name} {verb} {_to_cli_flag(option)}")
    query_kwargs = {
        option: value for option, value in date_options.items() if value is not None
    }
    if page_bytes is not None:
        if "page_bytes" not in query_params:
            raise ValueError(f"{name} does not take {_to_cli_flag('page_bytes')}")
        query_kwargs["page_bytes"] = page_bytes
    return available_queries[name](spark, input_folder, **query_kwargs)


COMMANDS = {
    "agenda": outbox.daily_agenda,
    "journal": outbox.daily_journal,
    "publish": outbox.publish,
    "schedule": outbox.schedule_agendas,
    "mail": mail.export,
    "backfill": archive.backfill,
    "reissue": archive.reissue,
    "index": search.index_journals,
    "search": search.search_journals,
    "timetable": planning.schedule_due_tasks,
    "factors": planning.productivity_factors,
    "quarantine": ingest.quarantine,
    "cache": ingest.update_cache,
    "compact": ingest.compact_snapshots,
    "refetch": ingest.queue_refetches,
    "load": ingest.load_feed,
    "audit": ingest.audit,
    "sync": store.sync_stored_tables,
    "refresh-projects": sync.refresh_projects,
    "refresh-labels": sync.refresh_task_labels,
    "upsert-events": sync.upsert_calendar_events,
    "sync-tasks": sync.sync_open_tasks,
    "merge-completions": sync.merge_completions,
    "project-history": sync.record_project_history,
    "erase": erasure.erase_accounts,
    "predict-work": training.predict_work_label,
    "suggest-projects": training.suggest_task_project,
    "predict-done": training.predict_task_done,
    "predict-time": training.predict_tracked_time,
    "cluster-rhythms": training.cluster_daily_rhythms,
    "follow": follow.follow,
    "query": query,
}


def iso_instant(written: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(written))


_OPTION_KINDS = {
    str: {},
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    time: {"type": time.fromisoformat},
    datetime: {"type": iso_instant},
    datetime | None: {"type": iso_instant},
    Sequence[str]: {"nargs": "+"},
    Sequence[int] | DataFrame: {"type": int, "nargs": "+"},
    Sequence[datetime] | None: {"type": iso_instant, "nargs": "+"},
    Bounds: {"type": Bounds, "metavar": "|".join(bounds.value for bounds in Bounds)},
}


def _to_cli_flag(option: str) -> str:
    return f"--{option.replace('_', '-')}"


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, skipping the session and expanding `rules` into its fields."""
    parameters = dict(inspect.signature(job).parameters)
    if parameters.pop("rules", None):
        parameters |= inspect.signature(DigestRules).parameters
    return list(parameters.values())[1:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dawnpost")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        for parameter in _get_job_parameters(job):
            subparser.add_argument(
                _to_cli_flag(parameter.name),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTION_KINDS[parameter.annotation],
            )
        subparser.add_argument(
            "--result-folder", help="a new folder for the result, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, and save its result or show the first rows."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    result_folder = options.pop("result_folder")
    if rules := {
        name: options.pop(name) for name in asdict(DigestRules()) if name in options
    }:
        options["rules"] = DigestRules(**rules)
    spark = build_session(f"dawnpost {command}")
    with scratch.scope(spark):
        try:
            result_df = COMMANDS[command](spark, **options)
        except (ValueError, FileNotFoundError) as error:
            parser.exit(1, f"dawnpost {command}: {error}\n")
        if result_folder:
            result_df.write.parquet(result_folder)
        else:
            result_df.show()
