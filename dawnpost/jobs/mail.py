"""Export a run's messages for a mail relay. This module does not send email."""

from datetime import UTC, datetime
from email.utils import format_datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from dawnpost.functions.display import text
from dawnpost.functions.instants import to_naive_utc
from dawnpost.functions.mail import build_multipart_email, encoded_header, is_address
from dawnpost.jobs.outbox import Outbox, run_id
from dawnpost.sources.outputs import OutputTable

_MAIL_KEY = ["run_id", "kind", "user_id"]
_ENVELOPE_COLUMNS = [*_MAIL_KEY, "recipient", "subject"]


def compose_emails(messages_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the envelope columns and full MIME `message` for each row with a valid recipient."""
    headers = {
        "From": col("recipient"),
        "To": col("recipient"),
        "Subject": encoded_header(col("subject")),
        "Date": lit(format_datetime(to_naive_utc(as_of).replace(tzinfo=UTC))),
        "Message-ID": text("<", concat_ws(".", *_MAIL_KEY), "@dawnpost.invalid>"),
    }
    mime_message = build_multipart_email(headers, col("text"), col("html"))
    return messages_df.where(is_address(col("recipient"))).select(
        *_ENVELOPE_COLUMNS, mime_message.alias("message")
    )


def export(
    spark: SparkSession, as_of: datetime, outbox_folder: str, mail_folder: str
) -> DataFrame:
    """Export a run's messages as emails, and return each with a `status` of ready or held.

    Ready emails are appended to the `handover` table as JSON Lines, skipping any already exported.
    The relay reads the folder named in each marker's `write` field. Messages without a valid
    address are recorded in the `held` table. A later export includes them once the run has been
    repeated with a corrected address.
    """
    run_partitions = [(run_id(as_of),)]
    messages_df = Outbox(spark, outbox_folder).read(as_of)

    handover_table = OutputTable(
        spark, f"{mail_folder}/handover", ["run_id"], file_format="json"
    )
    handover_table.append_new(compose_emails(messages_df, as_of), _MAIL_KEY)
    ready_df = handover_table.read(run_partitions)

    held_table = OutputTable(spark, f"{mail_folder}/held", ["run_id"])
    undeliverable_df = messages_df.where(~is_address(col("recipient"))).select(
        *_ENVELOPE_COLUMNS
    )
    held_table.replace(
        undeliverable_df.join(ready_df, _MAIL_KEY, "left_anti"), run_partitions
    )

    return ready_df.withColumn("status", lit("ready")).unionByName(
        held_table.read(run_partitions).withColumn("status", lit("held")),
        allowMissingColumns=True,
    )
