"""JDBC sink for writing the serving tables to an external relational database."""

import logging
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.undertone.database."
_WRITE_ATTEMPTS = 3

# SQL types keyed by Spark type or column name, followed by dialect-specific overrides.
# Widths are twice the serving limits because some databases count UTF-16 code units.
_COLUMN_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "timestamp": "TIMESTAMP",
    "string": "VARCHAR(500)",
    "bvid": "VARCHAR(100)",
    "message": "VARCHAR(1000)",
    "description": "VARCHAR(10000)",
}
_MYSQL_COLUMN_TYPES = {
    "timestamp": "DATETIME(6)",
    "bvid": "VARCHAR(100) COLLATE utf8mb4_bin",
    "description": "TEXT",
}
# Without these connection properties, the JDBC drivers send batches one row at a time.
_BATCH_REWRITES = {
    "mysql": {"rewriteBatchedStatements": "true"},
    "mariadb": {"useBulkStmts": "true"},
    "postgresql": {"reWriteBatchedInserts": "true"},
}


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema, constraints and indexes. ``parent`` adds a bvid foreign key with cascading deletes."""

    name: str
    schema: StructType
    key: str
    required: Sequence[str] = ()
    indexed: Sequence[str] = ()
    parent: str | None = None

    def statements(self, is_mysql: bool) -> list[str]:
        """Return the DDL for the table and its indexes. IDs are compared case-sensitively."""
        types = _COLUMN_TYPES | (_MYSQL_COLUMN_TYPES if is_mysql else {})
        clauses = []
        for column in self.schema:
            sql_type = types.get(column.name) or types[column.dataType.simpleString()]
            clauses.append(
                f"{column.name} {sql_type}{' NOT NULL' if column.name in (self.key, *self.required) else ''}"
            )
        clauses.append(f"PRIMARY KEY ({self.key})")
        if self.parent:
            clauses.append(
                f"FOREIGN KEY (bvid) REFERENCES {self.parent} (bvid) ON DELETE CASCADE"
            )
        body = ",\n  ".join(clauses)
        indexes = (
            f"CREATE INDEX {self.name}_by_{column} ON {self.name} ({column})"
            for column in self.indexed
        )
        return [f"CREATE TABLE {self.name} (\n  {body}\n)", *indexes]


@dataclass(frozen=True)
class Database:
    """JDBC client with a configurable batch size and number of parallel connections."""

    spark: SparkSession
    url: str = field(repr=False)
    credentials: dict[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 5000
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Read ``spark.undertone.database.url``, ``.user`` and ``.password`` from the session."""
        settings = {
            name: spark.conf.get(SETTINGS_PREFIX + name, None)
            for name in ("user", "password")
        }
        credentials = {
            name: value for name, value in settings.items() if value is not None
        }
        return cls(spark, spark.conf.get(SETTINGS_PREFIX + "url"), credentials)

    @property
    def product(self) -> str:
        return self.url.split(":")[1]

    def write_properties(self) -> dict[str, str]:
        return self.credentials | _BATCH_REWRITES.get(self.product, {})

    def ensure_table(self, table: TableDefinition) -> None:
        """Create the table with its constraints and indexes if it doesn't exist."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            namespace = (connection.getCatalog(), connection.getSchema())
            if not metadata.getTables(*namespace, name, None).next():
                for statement in table.statements(
                    is_mysql=self.product in ("mysql", "mariadb")
                ):
                    connection.createStatement().execute(statement)

    def empty(self, tables: Sequence[str]) -> None:
        """Delete all rows from the tables, in the given order."""
        with self._connection() as connection:
            for table in tables:
                connection.createStatement().execute(f"DELETE FROM {table}")

    def read(self, table: str, **options: str | int) -> DataFrame:
        reader = self.spark.read.options(fetchsize=self.batch_size, **options)
        df = reader.jdbc(self.url, table, properties=self.credentials)
        return df.toDF(*(name.lower() for name in df.columns))

    def count(self, table: str) -> int:
        return (
            self.read(f"(SELECT COUNT(*) AS n_rows FROM {table}) counted")
            .first()
            .n_rows
        )

    def insert_ignore(self, table: str, df: DataFrame, key: str, split_by: str) -> int:
        """Deduplicate by key, insert rows with new keys and return the number inserted.

        Existing keys are read in range partitions of the integer column ``split_by``. If a task
        fails after committing, Spark's retry hits a duplicate key error; the write then restarts,
        skipping the keys already inserted.
        """
        initial_count = self.count(table)
        for attempt in range(1, _WRITE_ATTEMPTS + 1):
            new_rows_df = df.dropDuplicates([key])
            if initial_count or attempt > 1:
                existing_keys_df = self._read_in_parallel(table, split_by).select(key)
                new_rows_df = new_rows_df.join(existing_keys_df, key, "left_anti")
            partitioned_df = new_rows_df.repartition(
                self.connections, key
            ).sortWithinPartitions(key)
            try:
                writer = partitioned_df.write.option("batchsize", self.batch_size)
                writer.jdbc(self.url, table, "append", self.write_properties())
                break
            except (Py4JJavaError, PySparkException):
                if attempt == _WRITE_ATTEMPTS:
                    raise
                log.warning(
                    "%s: write attempt %d failed, trying the missing rows again",
                    table,
                    attempt,
                )
        return self.count(table) - initial_count

    def _connection(self) -> closing:
        login = (self.credentials.get("user"), self.credentials.get("password"))
        return closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url, *login)
        )

    def _read_in_parallel(self, table: str, split_by: str) -> DataFrame:
        """Read a table over all connections, range-partitioned on the integer column ``split_by``."""
        bounds_query = f"(SELECT MIN({split_by}) AS lowest, MAX({split_by}) AS highest FROM {table}) bounds"
        lower_bound, upper_bound = (
            bound or 0 for bound in self.read(bounds_query).first()
        )
        partition_options = {
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": self.connections,
        }
        return self.read(table, partitionColumn=split_by, **partition_options)
