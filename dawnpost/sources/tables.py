"""Loading and schema validation of a run's input tables."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dawnpost.session import configure_session
from dawnpost.sources.outputs import open_table
from dawnpost.sources.schemas import TABLE_SCHEMAS


class SchemaMismatchError(ValueError):
    """Raised when an input table or declared column is missing, or a column has the wrong type."""


class Tables:
    """The tables in an input directory, each exposed as an attribute.

    A table is read from `<input_dir>/<name>.parquet` with its declared schema, unless a job
    maintains a newer copy in `<input_dir>/<name>`. Tables are loaded lazily, so only those that the
    job reads need to exist. DataFrames passed as keyword arguments override the stored tables.
    """

    def __init__(self, spark: SparkSession, input_dir: str, **overrides: DataFrame):
        if unknown_tables := overrides.keys() - TABLE_SCHEMAS.keys():
            raise ValueError(f"no such tables: {sorted(unknown_tables)}")
        self.spark = configure_session(spark)
        self.folder = input_dir
        self._frames = overrides

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            schema = StructType.fromDDL(TABLE_SCHEMAS[name])
            self._frames[name] = self._open(name, schema).select(*schema.names)
        return self._frames[name]

    def delivered(self, name: str) -> DataFrame:
        """Read `<name>.parquet` directly, ignoring any job-maintained copy of the table."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a new `Tables` with the named tables overridden by the given DataFrames."""
        return Tables(self.spark, self.folder, **(self._frames | overrides))

    def check(self, *table_names: str) -> None:
        """Validate the stored schemas, raising a `SchemaMismatchError` that lists every mismatch.

        Without this check, a missing column would silently read as null. Extra columns are allowed.
        """
        errors = [error for name in table_names for error in self._problems(name)]
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def _open(self, name: str, schema: StructType | None = None) -> DataFrame:
        output_table = open_table(self.spark, f"{self.folder}/{name}")
        if output_table.exists():
            return output_table.read()
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def _problems(self, name: str) -> list[str]:
        try:
            actual_types = dict(self._open(name).dtypes)
        except AnalysisException as error:
            return [f"{name} cannot be read ({error.getCondition()})"]
        expected_types = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromDDL(TABLE_SCHEMAS[name])
        }
        return [
            f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in expected_types.items()
            if actual_types.get(column) != expected_type
        ]
