from pyspark.sql.functions import col, lit, spark_partition_id

from dawnpost.llm.successors import with_next_values
from tests.llm.corpus import (
    create_documents_df,
    assert_adds_columns,
    generate_text,
    with_edge_case_rows,
)
from tests.llm.plain import reference_xxhash64
from tests.support import get_query_plan


def test_pairs_each_row_with_next_by_id_and_wraps_around(spark):
    def sort_key(row):
        doc_id, text = row
        return (
            doc_id is None,
            doc_id,
            reference_xxhash64(*[text.encode()] if text is not None else []),
        )

    rows = with_edge_case_rows([]) + [
        (2**62 + n * n, generate_text(20, n)) for n in range(200)
    ]
    ordered = sorted(rows, key=sort_key)
    expected = [
        (*row, *next_row) for row, next_row in zip(ordered, ordered[1:] + ordered[:1])
    ]
    docs = create_documents_df(spark, rows, "own", "next_own", "_range")
    result = with_next_values(
        docs, {"doc_id": col("doc_id"), "own": col("text")}, range_bytes=9_000
    )
    assert_adds_columns(result, ["own", "next_doc_id", "next_own"], expected)
    assert "Python" not in get_query_plan(result)


def test_partition_count_scales_with_input_and_size_stays_bounded(spark):
    for count in (2_000, 8_000):
        docs = spark.range(count).select("id", lit("ten bytes.")).toDF("doc_id", "text")
        result = with_next_values(
            docs, {"task": spark_partition_id()}, range_bytes=2_000
        )
        partition_sizes = dict(result.groupBy("task").count().collect())
        assert (
            len(partition_sizes) == count // 200 and max(partition_sizes.values()) < 300
        )
    assert get_query_plan(result).count(") Exchange") == 1


def test_single_document_and_empty_input(spark):
    for rows in ([(7, "alone")], []):
        result = with_next_values(
            create_documents_df(spark, rows), {"own": col("text")}
        )
        assert_adds_columns(result, ["next_own"], rows)
