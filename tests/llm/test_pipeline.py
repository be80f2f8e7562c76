import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from dawnpost.llm.frames import stage
from dawnpost.llm.queries import read_table
from tests.llm.corpus import generate_text, with_edge_case_rows, words

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        **dict.fromkeys(["lang", "score", "kept", "row", "pii"], pa.string()),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def write_corpus(corpus_dir, **tables):
    for name, fields in SCHEMAS.items():
        rows = [dict(zip(fields, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def make_document(doc_id, text):
    return doc_id, text, len(text or ""), None, *["theirs"] * 4


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, library_ids):
    texts = [
        "### ".join(words(60, n)) if n % 2 else generate_text(60, n) for n in range(60)
    ]
    rows = [make_document(*row) for row in with_edge_case_rows(texts, long_words=5_000)]
    near_duplicate_doc = make_document(100, generate_text(59, 0))
    contaminated_doc = make_document(
        101, f"{generate_text(40, 101)} {generate_text(12, 'item')}"
    )
    # The email address is fictitious.
    pii_doc = make_document(102, f"{generate_text(60, 102)} ann@mail.example.org")
    labels = [(n, 1 - n % 2) for n in range(40)] + [(9001, 1), (9002, 1), (-(2**63), 1)]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*rows, near_duplicate_doc, contaminated_doc, pii_doc],
        labels=labels,
        benchmark=[(1, generate_text(30, "item"))],
    )

    docs_df = read_table(spark, corpus_dir, "documents")
    results = []
    for _, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, corpus_dir))
        results.append(sorted(map(tuple, docs_df.collect()), key=repr))

    high_quality_docs = [row for row in rows if "###" not in (row[1] or "")]
    masked_doc = make_document(102, f"{generate_text(60, 102)} [EMAIL]")
    expected = [
        [*high_quality_docs, near_duplicate_doc, contaminated_doc, pii_doc],
        {*high_quality_docs, contaminated_doc, pii_doc},
        {*high_quality_docs, pii_doc},
        {*high_quality_docs, masked_doc},
    ]
    assert results[:4] == [sorted(stage_rows, key=repr) for stage_rows in expected]
    assert sum(piece[3] for piece in results[4]) == sum(
        len(library_ids(row[1])) + 1 for row in expected[3]
    )


def test_cli_writes_assembled_sequences(spark, tmp_path, library_ids):
    texts = {1: generate_text(40, 1), 2: None}
    corpus_dir = write_corpus(
        tmp_path, documents=[make_document(*row) for row in texts.items()]
    )
    corpus_pipeline.main([corpus_dir, str(tmp_path / "sequences")])
    [sequence] = pq.read_table(tmp_path / "sequences").to_pylist()
    assert sequence["doc_ids"] == [1, 2]
    assert np.frombuffer(sequence["ids"], "<u4").tolist() == [
        *library_ids(texts[1]),
        0,
        0,
    ]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
