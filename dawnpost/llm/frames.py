"""Spark helpers shared by the operators: Arrow text UDFs, row keys, sampling and staging."""

import io
import zipfile
from collections.abc import Buffer, Callable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import dawnpost
from dawnpost import scratch, session
from dawnpost.llm.arrays import TextArray
from dawnpost.skew import join_aggregated

# Process texts in slices of this many bytes so that the arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

_ARCHIVE = "dawnpost-tasks.zip"
_WRITE_BYTES = 1 << 20
_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Make NumPy and Arrow share one heap per worker, and reuse freed memory rather than map new pages.
_WORKER_ALLOCATOR_ENV = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(64 << 20),
}


def configure_executors(spark: SparkSession) -> None:
    """Ship the library to executors and configure the Python workers' batch size and allocator."""
    session.configure_session(spark)
    if spark.conf.get(_BATCH_BYTES_CONF[0], None) is None:
        spark.conf.set(*_BATCH_BYTES_CONF)
    for name, value in _WORKER_ALLOCATOR_ENV.items():
        spark.sparkContext.environment.setdefault(name, value)
    package = Path(dawnpost.__file__).parent
    is_shipped = any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles)
    # If the package is not a directory, it came from an archive that spark-submit already shipped.
    if is_shipped or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for source in package.rglob("*.py"):
            archive.write(source, source.relative_to(package.parent))
    with SharedFile(spark, _ARCHIVE) as file:
        file.write(content.getbuffer())
    spark.sparkContext.addPyFile(file.path)


class SharedFile(io.RawIOBase):
    """A writable stream to a new file in shared storage."""

    def __init__(self, spark: SparkSession, name: str):
        path = spark._jvm.org.apache.hadoop.fs.Path(
            scratch.new_folder(spark, "file"), name
        )
        self._stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
        self.path = path.toString()

    def writable(self) -> bool:
        return True

    def write(self, content: Buffer) -> int:
        view = memoryview(content).cast("B")
        for start in range(0, len(view), _WRITE_BYTES):
            self._stream.write(bytes(view[start : start + _WRITE_BYTES]))
        return len(view)

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise `rows` to shared storage with shuffle file cleanup enabled."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch.stage(rows, partition_by)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def sanitized_text() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def row_key() -> Column:
    """Build a document key that tolerates null or non-unique `doc_id`. Duplicate rows share a key."""
    return F.struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("hash")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `func`. Inlining it in a lambda would re-evaluate it per element."""
    return transform(array(value), func)[0]


def make_text_udf(
    spark: SparkSession,
    schema: str,
    compute: Callable[..., Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column and any extra columns to a struct of `schema`.

    `compute` receives a `TextArray` slice and the extra columns as Arrow arrays. It returns one
    sequence of values per struct field.
    """
    configure_executors(spark)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def to_arrow(values: Sequence, field: pa.Field) -> pa.Array:
        is_arrow = isinstance(values, pa.Array)
        return values.cast(field.type) if is_arrow else pa.array(values, field.type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks, offset = [pa.array([], pa.struct(fields))], 0
        for texts in TextArray.of(columns[0]).slices(slice_bytes):
            values = compute(
                texts, *(column.slice(offset, len(texts)) for column in columns[1:])
            )
            chunks.append(
                pa.StructArray.from_arrays(map(to_arrow, values, fields), fields=fields)
            )
            offset += len(texts)
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def attach(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting columns with the same names."""
    name = unique_column_name(rows, "_fields")
    rows = rows.withColumn(name, struct)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: col(name)[field] for field in fields}).drop(name)


def attach_by_key(
    docs: DataFrame, lookup: DataFrame, build_result: Callable[[Column], Column]
) -> DataFrame:
    """Left-join `lookup` on its `key` and add the fields of the struct from `build_result`.

    `build_result` receives each document's matching row as a struct, or null if there is no match.
    """
    key_col = unique_column_name(docs, "_key")
    match_col = unique_column_name(docs, "_match")
    lookup = lookup.select(col("key").alias(key_col), F.struct("*").alias(match_col))
    joined = join_aggregated(
        docs.withColumn(key_col, row_key()), lookup, [key_col], "left"
    )
    return attach(joined, build_result(col(match_col))).drop(key_col, match_col)


def bounded_sample(examples: DataFrame, max_rows: int, max_bytes: int) -> list[Row]:
    """Sample distinct, untruncated rows by hash, up to `max_rows` and `max_bytes` of total `text`."""
    row_hash = xxhash64(*examples.columns)
    sizes = examples.select(row_hash.alias("ticket"), octet_length("text")).distinct()
    selected_hashes, remaining_bytes = [], max_bytes
    for hash_value, size in sizes.orderBy("ticket").limit(max_rows).collect():
        if size <= remaining_bytes:
            selected_hashes.append(hash_value)
            remaining_bytes -= size
    sample_keys = pa.table({"ticket": pa.array(selected_hashes, pa.int64())})
    sample = examples.withColumn("ticket", row_hash).join(
        broadcast(examples.sparkSession.createDataFrame(sample_keys)),
        "ticket",
        "left_semi",
    )
    return sorted(sample.distinct().collect(), key=lambda row: row.ticket)
