"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves the `documents` schema.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from dawnpost import scratch
from dawnpost.llm.decontamination import drop_contaminated
from dawnpost.llm.frames import stage
from dawnpost.llm.near_duplicates import drop_near_duplicates
from dawnpost.llm.packing import assemble_sequences, pack_best_fit
from dawnpost.llm.pieces import tokenize_into_pieces
from dawnpost.llm.pii import mask_pii
from dawnpost.llm.quality import drop_low_quality, fit_quality
from dawnpost.llm.queries import MIN_QUALITY, SEQUENCE_TOKENS, read_table
from dawnpost.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by a quality classifier trained on `labels`.

    Without labels, nothing is dropped. Texts are scored in full, with null treated as empty. Rows
    without an ID or label are also scored, and duplicate rows are kept or dropped together.
    Columns are unchanged, and empty input gives empty output.
    """
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model, MIN_QUALITY)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster, ordering null IDs last.

    Texts are compared in full, and null or blank texts are not considered near-duplicates. Rows
    with the same ID and text are deduplicated. Columns are unchanged, and empty input gives empty
    output.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a `benchmark` item, or an entire shorter item.

    Texts are searched in full. Null and empty texts are kept, and an empty benchmark drops nothing.
    Duplicate rows are kept or dropped together. Columns are unchanged, and empty input gives empty
    output.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders in texts of any length, and recompute `n_chars`.

    All rows are kept, including duplicates. Rows without PII, including null and empty texts, are
    unchanged, as are all other columns. Empty input gives empty output.
    """
    pii_df = mask_pii(docs.select("text", struct("*").alias("row")))
    masked_row = col("row").withField("text", col("masked_text"))
    if "n_chars" in docs.columns:
        length = F.length("masked_text").cast(docs.schema["n_chars"].dataType)
        masked_row = masked_row.withField("n_chars", length)
    row = when(size("pii") > 0, masked_row).otherwise(col("row"))
    return pii_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and bin-pack the chunks into 2048-token sequences.

    Returns one row per chunk, with its token IDs and its position in a sequence. A null or empty
    text yields one chunk containing only the end-of-document token, and a long text yields several.
    Duplicate rows are packed separately. Only `doc_id` and `text` are read, and empty input gives
    empty output.
    """
    return pack_best_fit(tokenize_into_pieces(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared staging directory.

    Null texts are treated as empty, extra columns pass through to the last stage, and empty input
    gives empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "input_folder", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "sequences_folder", help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    with scratch.scope(spark):
        assemble_sequences(run(spark, args.input_folder)).write.parquet(
            args.sequences_folder
        )


if __name__ == "__main__":
    main()
