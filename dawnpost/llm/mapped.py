"""Large read-only arrays, memory-mapped and shared by all Python workers on an executor.

A broadcast variable gives each worker its own in-memory copy. These arrays are instead written once
to the shared directory as an Arrow IPC stream. Spark distributes the file to every executor,
including replacements for lost ones. Workers memory-map it, so they share a single copy and load
only the pages they access.
"""

import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dawnpost import scratch
from dawnpost.llm.frames import SharedFile
from dawnpost.sources.folders import HadoopDirectory

Arrays = dict[str, np.ndarray]


def serialize_arrays(arrays: Arrays) -> bytes:
    """Serialize the arrays as an Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    _write_ipc_stream(arrays, sink)
    return sink.getvalue().to_pybytes()


def share(spark: SparkSession, arrays: Arrays) -> str:
    """Distribute arrays to the executors and return the file name to pass to `mapped`."""
    name = f"arrays-{uuid.uuid4().hex}"
    with SharedFile(spark, name) as file:
        _write_ipc_stream(arrays, pa.PythonFile(file, "w"))
    spark.sparkContext.addFile(file.path)
    return name


def share_serialized_arrays(df: DataFrame) -> tuple[str, ...]:
    """Distribute a column of `serialize_arrays` output, one file per row, and return the names."""
    spark = df.sparkSession
    output_dir = scratch.new_folder(spark, "arrays")
    # The text writer preserves raw bytes. Its trailing newline comes after the end of the stream.
    payloads = df.select(col(df.columns[0]).cast("string"))
    payloads.write.option("maxRecordsPerFile", 1).text(output_dir, compression="none")
    names = HadoopDirectory(spark, output_dir).matching("part-*")
    for name in names:
        spark.sparkContext.addFile(f"{output_dir}/{name}")
    return tuple(names)


@lru_cache(maxsize=8)
def mapped(*names: str) -> list[Arrays]:
    """Memory-map the arrays in each named file, skipping empty files left by empty partitions."""
    buffers = (pa.memory_map(SparkFiles.get(name)).read_buffer() for name in names)
    batches = (
        pa.ipc.open_stream(buffer).read_next_batch()
        for buffer in buffers
        if buffer.size
    )
    return [
        {name: batch[name].values.to_numpy() for name in batch.schema.names}
        for batch in batches
    ]


def _write_ipc_stream(arrays: Arrays, sink: pa.NativeFile) -> None:
    columns = (
        pa.LargeListArray.from_arrays([0, len(values)], values)
        for values in arrays.values()
    )
    batch = pa.record_batch(list(columns), list(arrays))
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
