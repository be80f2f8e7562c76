"""Test that emails round-trip through a parser. Addresses and the header injection are synthetic."""

import email
import email.policy
from datetime import date

import pytest

from dawnpost.functions.mail import is_address
from dawnpost.jobs import mail
from dawnpost.jobs.outbox import Outbox
from dawnpost.plans.defaults import AS_OF, PREVIOUS_AS_OF
from dawnpost.sources.outputs import open_table
from tests.support import evaluate_column_function, collect_sorted_rows

MESSAGE_SCHEMA = (
    "user_id long, report_date date, page long, subject string, sender string, recipient string, "
    "text string, line_counts map<string,long>, parts map<string,string>, html string"
)
HTML = "<p>Grüße 🎉</p>\r\n--=_digest\n.\n" + "x" * 5000


@pytest.fixture
def export(spark, tmp_path):
    def run_export(*headers):
        rows = [
            (
                user,
                date(2024, 3, 10),
                1,
                subject,
                address,
                address,
                "Plain",
                {},
                {},
                HTML,
            )
            for user, (address, subject) in enumerate(headers)
        ]
        outbox_dir = str(tmp_path / "outbox")
        Outbox(spark, outbox_dir).write(
            AS_OF, {"agenda": spark.createDataFrame(rows, MESSAGE_SCHEMA)}
        )
        return mail.export(spark, AS_OF, outbox_dir, str(tmp_path / "mail"))

    return run_export


def test_email_address_validation(spark):
    valid = ["a@b", "a+b@example.com", '"<>"@[x]']
    invalid = [None, "", "a", "@b", "a@", "a@b@c", "a b@c", "a@b\n", "ä@example.com"]
    actual = evaluate_column_function(spark, is_address, "string", valid + invalid)
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_exported_email_round_trips(export):
    subjects = [
        "Plain",
        "Eve\r\nBcc: someone@example.com",
        "  spaces   stay ",
        "=?utf-8?B?SGk=?=",
        "🎉" * 40 + "Zoë " + "long " * 500,
    ]
    exported = export(*(("a@example.com", subject) for subject in subjects)).collect()
    assert sorted(row.subject for row in exported) == sorted(subjects)
    for row in exported:
        assert max(map(len, row.message.encode("ascii").split(b"\r\n"))) <= 76
        parsed = email.message_from_string(row.message, policy=email.policy.strict)
        assert parsed["Subject"] == row.subject.replace("\r", " ").replace("\n", " ")
        assert parsed["From"] == parsed["To"] == "a@example.com"
        assert "Bcc" not in parsed
        assert parsed.get_content_type() == "multipart/alternative"
        parts = [
            (part.get_content_type(), part.get_content())
            for part in parsed.iter_parts()
        ]
        assert parts == [("text/plain", "Plain"), ("text/html", HTML)]


def test_rerun_exports_only_newly_deliverable_messages(spark, tmp_path, export):
    first_df = export(("a@example.com", "One"), (None, "Two"), ("no address", "Three"))
    assert collect_sorted_rows(first_df, "user_id", "status") == [
        (0, "ready"),
        (1, "held"),
        (2, "held"),
    ]
    assert collect_sorted_rows(first_df.where("status = 'held'"), "message") == [
        (None,),
        (None,),
    ]

    second_df = export(
        ("a@example.com", "One"), ("b@example.com", "Two"), ("no address", "Three")
    )
    assert collect_sorted_rows(second_df, "user_id", "status") == [
        (0, "ready"),
        (1, "ready"),
        (2, "held"),
    ]
    handover_table = open_table(spark, str(tmp_path / "mail/handover"))
    assert collect_sorted_rows(handover_table.read_last_write()[0], "user_id") == [(1,)]


def test_export_rejects_unpublished_run(spark, tmp_path, export):
    export(("a@example.com", "One"))
    with pytest.raises(FileNotFoundError, match="20240309T133000Z"):
        mail.export(
            spark, PREVIOUS_AS_OF, str(tmp_path / "outbox"), str(tmp_path / "mail")
        )
