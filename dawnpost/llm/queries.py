"""Queries that apply the corpus operators to full tables with production settings.

Each query reads `documents`, and where needed `labels` or `benchmark`, from a directory of Parquet
tables. Results cover the whole corpus, with long outputs replaced by digests.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from dawnpost.llm import pii_patterns
from dawnpost.llm.collocations import top_collocations, find_collocations
from dawnpost.llm.decontamination import find_contamination
from dawnpost.llm.language import fit_languages, identify_languages
from dawnpost.llm.licenses import scan_licenses
from dawnpost.llm.near_duplicates import near_duplicates
from dawnpost.llm.packing import pack_best_fit
from dawnpost.llm.pieces import tokenize_into_pieces
from dawnpost.llm.pii import find_pii
from dawnpost.llm.quality import fit_quality, score_quality
from dawnpost.llm.repeats import remove_repeated_substrings
from dawnpost.llm.sharding import assign_shards
from dawnpost.llm.token_counts import count_tokens

SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 1024
MIN_QUALITY = 0.3

# Reference implementation of `phrase_collocations` in DuckDB SQL; not designed to scale.
PHRASE_COLLOCATIONS_SQL = (
    resources.files(__package__) / "phrase_collocations.sql"
).read_text()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether `doc_id`, cast to string, hashes to `fold` by CRC-32; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return the position of each piece."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_best_fit(checksummed, SEQUENCE_TOKENS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 1024 tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and summarize the result per document."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), window=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates at 80% four-word shingle similarity and flag which ones to keep."""
    docs = read_table(spark, data_dir, "documents")
    clustered = near_duplicates(docs, shingle_words=4, min_percent=80)
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and label, holding out 20% of labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-based ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_patterns.KINDS
        ),
        sha2(format_spans(filter_spans(*pii_patterns.KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram and summarize matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    return identify_languages(docs, fit_languages(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest_language").alias("lang_pred"),
        col("confidence").alias("score"),
        "cross_entropy",
        "rejected",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text license match and all the licenses it declares."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text_license",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations of two or three words for each language."""
    docs = read_table(spark, data_dir, "documents")
    collocations = find_collocations(docs, max_words=3, min_count=10, nested_percent=50)
    return top_collocations(collocations, 2000)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, balanced by row count.

    `grown_shard` is null because a row's shard depends on the other rows as well as on its key.
    """
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(doc_stats, n_shards=8).withColumn(
        "grown_shard", lit(None).cast("int")
    )
