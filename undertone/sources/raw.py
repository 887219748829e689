"""Readers that load the raw Parquet tables with their declared schemas."""

from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from undertone.schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def _leaf_types(schema: StructType, prefix: str = "") -> Iterator[tuple[str, str]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_types(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, field.dataType.simpleString()


def require_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaMismatch`` for missing columns or mismatched types. Extra columns are allowed."""
    actual_types = dict(_leaf_types(actual))
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'absent')}"
        for column, expected_type in _leaf_types(expected)
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")


@dataclass(frozen=True)
class RawTables:
    """Reader for the raw tables in ``data_dir``, each a ``<name>.parquet`` file or directory.

    Jobs that write data set ``checked`` so that every ``read`` goes through ``read_checked``.
    """

    spark: SparkSession
    data_dir: str
    checked: bool = False
    _sound: set[str] = field(default_factory=set, init=False, repr=False, compare=False)

    def read(self, name: str) -> DataFrame:
        return self.read_checked(name) if self.checked else self._read(name)

    def read_checked(self, name: str) -> DataFrame:
        """Read a table after validating one file's Parquet footer against the declared schema.

        Spark reads a missing column as nulls, so a job could overwrite a valid table with an empty one.
        """
        if name not in self._sound:
            require_schema(
                name, self.spark.read.parquet(self._path(name)).schema, RAW_TABLES[name]
            )
            self._sound.add(name)
        return self._read(name)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(RAW_TABLES[name]).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return an oldest-first stream reader. Overrides ``maxFileAge``, whose default skips week-old files."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_raw(
    spark: SparkSession, path: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of the raw table ``name``."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(RAW_TABLES[name])
        .parquet(path)
    )
