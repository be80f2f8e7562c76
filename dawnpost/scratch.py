"""Storage for intermediate results that must survive executor loss.

All data is written under the shared directory configured by `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")
_staged_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The application's own folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="dawnpost-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame, partition_by: Sequence[str] = (), spark: SparkSession | None = None
) -> DataFrame:
    """Materialize `rows` as Parquet and read it back, optionally in another session.

    Unlike a checkpoint, the result has accurate size statistics, which Spark uses to decide
    whether it is small enough to broadcast.
    """
    spark = spark or rows.sparkSession
    path = new_folder(spark, "staged")
    rows.write.parquet(path, partitionBy=list(partition_by))
    _staged_in_scope.get([]).append(path)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _staged_folder_by_df[staged_df] = path
    return staged_df


def release(staged_df: DataFrame) -> None:
    """Delete the staging directory of a DataFrame, which must not be read afterwards.

    `staged_df` must be the same object that `stage` returned.
    """
    _delete_folder(staged_df.sparkSession, _staged_folder_by_df.pop(staged_df))


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that `stage` created within the block.

    DataFrames staged in the block cannot be read afterwards.
    """
    staged_paths: list[str] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for path in staged_paths:
            _delete_folder(spark, path)


def _delete_folder(spark: SparkSession, staged_folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(staged_folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
