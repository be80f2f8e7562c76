"""Output tables with atomic commits, safe against interrupted or retried jobs.

Spark's overwrite mode deletes the old files before the new ones are in place. Here every write goes
to a new directory and is committed by atomically creating a small marker file that references it:

    messages/write=00000001-9f2c41d7/run_id=20240310T123000Z/kind=agenda/part-*.parquet
    messages/_markers/00000001.json

The latest commit marker lists the table's active directories, and a read is a plain scan of those.
Readers therefore see the table either before or after a write, never a partial result. Nothing is
ever deleted; `unused_folders` lists cleanup candidates for a retention job.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dawnpost.sources.folders import HadoopDirectory

# Values of all partition columns, or of a prefix of them.
Partition = tuple


class ConcurrentWriteError(RuntimeError):
    """Raised when a write cannot commit because another job modified the data it depends on."""


@dataclass(frozen=True)
class _CommitMarker:
    number: int = 0
    write: str | None = None
    folders: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    file_format: str = "parquet"
    schema: dict | None = None
    progress: dict = field(default_factory=dict)


def _get_marker_path(version: int) -> str:
    return f"_markers/{version:08d}.json"


def _read_latest_marker(folder: HadoopDirectory) -> _CommitMarker:
    marker_json = folder.read_last("_markers/[0-9]*.json")
    return _CommitMarker(**json.loads(marker_json)) if marker_json else _CommitMarker()


def _parse_partition_values(folder: str) -> Partition:
    return tuple(segment.partition("=")[2] for segment in folder.split("/")[1:])


def _filter_partition_dirs(
    folders: list[str], partitions: Iterable[Partition] | None
) -> list[str]:
    if partitions is None:
        return folders
    prefixes = {tuple(map(str, partition)) for partition in partitions}
    depths = {len(partition) for partition in prefixes}
    return [
        f
        for f in folders
        if any(_parse_partition_values(f)[:depth] in prefixes for depth in depths)
    ]


class OutputTable:
    """A table that supports atomic appends, full overwrites and partition overwrites.

    Partition values must be dates, numbers or simple identifiers. A write can store `progress`
    metadata, such as a micro-batch ID, in its commit marker. Jobs may overwrite disjoint partitions
    concurrently; for any other concurrent writes, only the first commit succeeds.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._format = file_format
        self._folder = HadoopDirectory(spark, path)
        self._seen: _CommitMarker | None = None

    def exists(self) -> bool:
        return self._marker().number > 0

    def progress(self) -> dict:
        """Return the progress metadata of all commits, with the latest value for each key."""
        return self._marker().progress

    def folders(self, partitions: Iterable[Partition] | None = None) -> list[str]:
        """Return the table's active data directories, oldest first."""
        return _filter_partition_dirs(self._marker().folders, partitions)

    def partitions(self) -> list[Partition]:
        """Return the partitions that have active directories, with their values as strings."""
        return sorted(set(map(_parse_partition_values, self.folders())))

    def partitions_of(self, rows: DataFrame) -> list[Partition] | None:
        """Return the distinct partitions in `rows`, or None (the whole table) if unpartitioned."""
        # Collects only one small row per partition, regardless of input size.
        return (
            rows.select(*self.partition_by).distinct().collect()
            if self.partition_by
            else None
        )

    def unused_folders(self) -> list[str]:
        """Return superseded or uncommitted directories, including those still being written."""
        return sorted(set(self._written("write=*")) - set(self.folders()))

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current table version. Later writes do not affect the returned DataFrame."""
        return self._scan(self.folders(partitions))

    def read_last_write(self) -> tuple[DataFrame, list[Partition]]:
        """Return the rows and partitions written by the latest commit."""
        marker = self._marker()
        folders = [
            folder for folder in marker.folders if folder.startswith(marker.write)
        ]
        return self._scan(folders), list(map(_parse_partition_values, folders))

    def replace(
        self, rows: DataFrame, partitions: Sequence[Partition] | None = None, **progress
    ) -> None:
        """Overwrite the given partitions with `rows`, or the whole table if `partitions` is None."""
        base_marker = self._marker()
        if (
            _filter_partition_dirs(base_marker.folders, partitions)
            != base_marker.folders
        ):
            if (base_marker.partition_by, base_marker.file_format) != (
                self.partition_by,
                self._format,
            ):
                raise ValueError(
                    f"{self.path} holds a table laid out by {base_marker.partition_by}"
                )
            rows = rows.select(*StructType.fromJson(base_marker.schema).names)

        write_dir = f"write={base_marker.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        rows.write.format(self._format).partitionBy(self.partition_by).save(
            f"{self.path}/{write_dir}"
        )
        new_dirs = self._written(write_dir)

        latest_marker = self._marker()
        conflict_scope = partitions or None
        if _filter_partition_dirs(
            latest_marker.folders, conflict_scope
        ) != _filter_partition_dirs(base_marker.folders, conflict_scope):
            raise ConcurrentWriteError(
                f"another job has changed {self.path}; run this one again"
            )
        replaced_dirs = set(_filter_partition_dirs(latest_marker.folders, partitions))
        new_marker = _CommitMarker(
            number=latest_marker.number + 1,
            write=write_dir,
            folders=[
                folder
                for folder in latest_marker.folders
                if folder not in replaced_dirs
            ]
            + new_dirs,
            partition_by=self.partition_by,
            file_format=self._format,
            schema=rows.schema.jsonValue(),
            progress=latest_marker.progress | progress,
        )
        self._folder.create(
            _get_marker_path(new_marker.number),
            json.dumps(asdict(new_marker), indent=1),
        )

    def append(self, rows: DataFrame, **progress) -> None:
        """Append `rows` to the table."""
        self.replace(self.by_partition(rows), [], **progress)

    def append_new(self, rows: DataFrame, key: list[str], **progress) -> None:
        """Deduplicate `rows` by `key` and append those whose key is not already in the table.

        A key must always map to the same partition, as only the partitions in `rows` are read.
        """
        new_df = rows.dropDuplicates(key)
        if self.exists():
            existing_df = self.read(self.partitions_of(rows))
            new_df = new_df.join(existing_df, key, "left_anti").select(*rows.columns)
        self.append(new_df, **progress)

    def by_partition(self, rows: DataFrame) -> DataFrame:
        """Rebalance `rows` by the partition columns to avoid writing many small files."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _marker(self) -> _CommitMarker:
        """Return the latest commit marker, listing markers once and then probing for newer ones."""
        marker = self._seen or _read_latest_marker(self._folder)
        while next_marker_json := self._folder.read(
            _get_marker_path(marker.number + 1)
        ):
            marker = _CommitMarker(**json.loads(next_marker_json))
        self._seen = marker
        return marker

    def _written(self, write_glob: str) -> list[str]:
        return self._folder.matching(
            "/".join([write_glob, *(f"{c}=*" for c in self.partition_by)])
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        schema_json = self._marker().schema
        if schema_json is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = StructType.fromJson(schema_json)
        reader = (
            self.spark.read.format(self._format)
            .schema(schema)
            .option("basePath", self.path)
        )
        return reader.load([f"{self.path}/{folder}" for folder in folders]).select(
            *schema.names
        )


def open_table(spark: SparkSession, path: str) -> OutputTable:
    """Open the output table at `path` with its committed partitioning and file format."""
    marker = _read_latest_marker(HadoopDirectory(spark, path))
    return OutputTable(spark, path, marker.partition_by, marker.file_format)
