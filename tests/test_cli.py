from datetime import date

import pytest

from dawnpost.cli import COMMANDS, main
from dawnpost.jobs.outbox import Outbox
from tests.support import ONE_USER, write_tables


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert "--result-folder" in capsys.readouterr().out


def test_publish_command_writes_outbox_partition(spark, awkward_dir, tmp_path, capsys):
    folder_args = ["--input-folder", awkward_dir, "--outbox-folder", str(tmp_path)]
    main(
        [
            "publish",
            "--as-of",
            "2024-03-10T05:30:00-07:00",
            "--kinds",
            "journal",
            *folder_args,
        ]
    )
    assert Outbox(spark, str(tmp_path)).messages.partitions() == [
        ("20240310T123000Z", "journal")
    ]
    assert "20240310T123000Z" in capsys.readouterr().out


def test_query_command_writes_parquet_result(spark, awkward_dir, tmp_path):
    result_dir = str(tmp_path / "result")
    folder_args = ["--input-folder", awkward_dir, "--result-folder", result_dir]
    main(["query", "--name", "feed_health", *folder_args])
    assert spark.read.parquet(result_dir).count() > 0


@pytest.mark.parametrize(
    ("name", "option"),
    [
        ("day_bounds", "--as-of"),
        ("journal_backfill", "--first"),
        ("agenda_at_local_morning", "--day"),
        ("publish_outbox", "--runs"),
        ("predict_tracked_time", "--first"),
    ],
)
def test_query_command_rejects_missing_date_option(
    spark, awkward_dir, capsys, name, option
):
    with pytest.raises(SystemExit):
        main(["query", "--name", name, "--input-folder", awkward_dir])
    assert f"needs {option}" in capsys.readouterr().err


def test_custom_rule_options_apply_to_digests(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        task_labels=[(1, 5, "Office")],
        tasks=[(1, 1, None, "File it", 0, date(2024, 3, 10), [5])],
        calendar_events=[(1, "c", "e", "Holiday", {"date": "2024-03-10"}, "UTC")],
        **ONE_USER,
    )
    folder_args = ["--input-folder", data_dir, "--outbox-folder", str(tmp_path)]
    rule_args = (
        "--work-label Office --day-limits half_open --all-day-offset-hours 8".split()
    )
    main(["publish", "--as-of", "2024-03-10T00:00:00Z", *folder_args, *rule_args])
    parts = dict(
        Outbox(spark, str(tmp_path)).messages.read().select("kind", "parts").collect()
    )
    assert "File it" in parts["agenda"]["work_tasks"]
    assert "12:00 AM</td><td>Holiday" in parts["agenda"]["today_events"]
    assert "08:00 AM</td><td>Holiday" in parts["journal"]["day_events"]


def test_page_bytes_option_controls_pagination(spark, tmp_path):
    tasks = [(1, n, None, "File it", n, date(2024, 3, 10)) for n in range(3)]
    data_dir = write_tables(tmp_path / "data", tasks=tasks, **ONE_USER)
    result_dir = f"{tmp_path}/result"
    options = "--name render_section_pages --as-of 2024-03-10T00:00:00Z --page-bytes 1".split()
    main(["query", *options, "--input-folder", data_dir, "--result-folder", result_dir])
    assert spark.read.parquet(result_dir).where("n_pages = 3").count() == 3
