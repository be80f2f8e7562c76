"""Small synthetic corpora that include the edge-case rows every operator must handle."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, lit

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = [
    "key",
    "_key",
    "_match",
    "_fields",
    "row",
    "digest",
    "node",
    "ticket",
    "lines",
    "a.b",
]

Document = tuple[int | None, str | None]


def words(count: int, seed: object, alphabet: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def generate_text(
    word_count: int, seed: object, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(words(word_count, seed, alphabet))


def with_edge_case_rows(
    texts: Iterable[str], long_words: int = 60_000
) -> list[Document]:
    """Number the texts from 0 and append nulls, blanks, duplicate rows and ids, and a long text."""
    return [
        *enumerate(texts),
        (9000, None),
        (9001, ""),
        (9002, " \t\n"),
        (None, None),
        (None, generate_text(60, "without an id")),
        *[(9003, generate_text(60, "repeated"))] * 2,
        (9004, generate_text(60, "one text")),
        (9004, generate_text(60, "another text")),
        (-(2**63), "Ünï 🎉 漢字 \x00 x"),
        (9005, generate_text(long_words, "long")),
    ]


def create_documents_df(
    spark, rows: Sequence[Document], *conflicting_columns: str
) -> DataFrame:
    """Create a three-partition DataFrame of the rows, adding the passthrough and given columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = dict.fromkeys(
        [*PASSTHROUGH_COLUMNS, *conflicting_columns], lit("theirs")
    )
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def assert_adds_columns(
    result_df: DataFrame, columns: Sequence, expected_rows: Iterable[tuple]
) -> None:
    """Assert `doc_id` and `columns` match `expected_rows` and passthrough columns are unchanged."""
    passthrough_values = array_distinct(
        array(*(f"`{name}`" for name in PASSTHROUGH_COLUMNS))
    )
    rows = result_df.select(passthrough_values, "doc_id", *columns).collect()
    assert all(row[0] == ["theirs"] for row in rows)
    actual = Counter(_to_hashable(row[1:]) for row in rows)
    expected = Counter(map(_to_hashable, expected_rows))
    assert (
        actual == expected
    ), f"extra {actual - expected!r:.600}, missing {expected - actual!r:.600}"


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )
