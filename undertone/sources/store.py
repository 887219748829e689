"""Output store for the jobs: named tables with atomic commits.

Spark writes every change to a new subfolder. A small JSON manifest under ``_commits`` then lists
the subfolders that make up each table, along with the jobs' progress metadata. As a result, a
failed job leaves existing tables intact, a table can be overwritten by a query that reads from it,
and rows become visible atomically with their progress metadata. A folder is only ever deleted by
the run that wrote it.
"""

import copy
import json
import logging
import re
import threading
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from undertone.operators.selection import first_per_key
from undertone.sources.filesystem import Folder
from undertone.sources.raw import require_schema
from undertone.sources.scratch import scratch_folder

log = logging.getLogger(__name__)

_COMMITS = "_commits"
_TABLES = "tables"
UPSERTS_BETWEEN_COMPACTIONS = 32
MAX_FOLDERS = 64


def count_written(table: str, written: DataFrame) -> int:
    """Log and return the number of rows written. For Parquet, the count comes from the file footers."""
    row_count = written.count()
    log.info("%s: wrote %d rows", table, row_count)
    return row_count


class Store:
    """A snapshot of the tables under ``root``, taken on open, plus this instance's own changes.

    If no root is given, the store uses a scratch folder. Only one writer process is supported at a
    time: a commit raises ``FileExistsError`` if another writer has committed concurrently.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or scratch_folder(spark))
        self._lock = threading.RLock()
        self._in_transaction = False
        self._state = {"version": 0, "tables": {}, "notes": {}}
        commits = [
            name for name in self.folder.names_in(_COMMITS) if name.endswith(".json")
        ]
        if commits:
            self._state = json.loads(self.folder.read_text(f"{_COMMITS}/{commits[-1]}"))

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    def tables(self) -> list[str]:
        return sorted(self._state["tables"])

    def paths(self, table: str) -> list[str]:
        """Return the paths of the table's current data folders."""
        return [self.folder.path_of(name) for name in self._entry(table)["folders"]]

    def unused_paths(self) -> list[str]:
        """Return folders from superseded or incomplete writes, for a retention job to delete when idle."""
        active_folders = {
            name
            for entry in self._state["tables"].values()
            for name in entry["folders"]
        }
        all_folders = (
            f"{_TABLES}/{table}/{name}"
            for table in self.folder.names_in(_TABLES)
            for name in self.folder.names_in(f"{_TABLES}/{table}")
        )
        return [
            self.folder.path_of(name)
            for name in all_folders
            if name not in active_folders
        ]

    def release(self, *tables: str) -> None:
        """Delete the unreferenced folders that this instance wrote for the given tables.

        This invalidates DataFrames that read earlier versions of these tables. Call it before or after
        changing them, never between a change and its commit.
        """
        for table in tables:
            active_folders = self._entry(table)["folders"] if table in self else ()
            for name in sorted(self.folder.own_names.difference(active_folders)):
                if name.startswith(f"{_TABLES}/{table}/"):
                    self.folder.remove_own(name)

    def read_all_files(self, table: str) -> DataFrame:
        """Read all files under the table's location, including those not in the current version."""
        return self._load(
            self._entry(table), [self.folder.path_of(f"{_TABLES}/{table}/*")]
        )

    def read(self, table: str) -> DataFrame:
        entry = self._entry(table)
        df = self._load(entry, self.paths(table))
        if "newest_by" in entry and len(entry["folders"]) > 1:
            return first_per_key(df, entry["key"], [F.desc(entry["newest_by"])])
        return df

    def note(self, name: str, default: Any = None) -> Any:
        return self._state["notes"].get(name, default)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically, or roll back if it raises. Transactions can be nested."""
        with self._lock:
            is_outermost, self._in_transaction = not self._in_transaction, True
            previous_state = copy.deepcopy(self._state)
            try:
                yield
                if is_outermost and self._state != previous_state:
                    self._state["version"] += 1
                    commit_file = f"{_COMMITS}/{self._state['version']:012d}.json"
                    self.folder.create_text(commit_file, json.dumps(self._state))
            except BaseException:
                self._state = previous_state
                raise
            finally:
                self._in_transaction = not is_outermost

    def set_note(self, name: str, value: Any) -> None:
        """Store a small JSON metadata value, such as the last completed batch number."""
        with self.transaction():
            self._state["notes"][name] = value

    def apply_once(
        self, progress_key: str, batch_no: int, apply_batch: Callable[[], object]
    ) -> bool:
        """Run ``apply_batch`` and commit, unless ``batch_no`` is already applied. Batches may be out of order."""
        with self.transaction():
            applied_ranges = self.note(progress_key, [])
            if any(start <= batch_no <= end for start, end in applied_ranges):
                log.info("%s: batch %d is already applied", progress_key, batch_no)
                return False
            apply_batch()
            ranges: list[list[int]] = []
            for start, end in sorted([*applied_ranges, [batch_no, batch_no]]):
                ranges.append(
                    [
                        (
                            ranges.pop()[0]
                            if ranges and ranges[-1][1] == start - 1
                            else start
                        ),
                        end,
                    ]
                )
            self.set_note(progress_key, ranges)
            return True

    def n_applied(self, progress_key: str) -> int:
        return sum(end - start + 1 for start, end in self.note(progress_key, []))

    def create(
        self, table: str, schema: StructType, file_format: str = "parquet"
    ) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        if not re.fullmatch(r"[A-Za-z][\w.-]*", table):
            raise ValueError(f"{table!r} can't be the name of a table")
        with self.transaction():
            entry = {"schema": schema.jsonValue(), "format": file_format, "folders": []}
            self._state["tables"][table] = entry

    def ensure(self, table: str, schema: StructType) -> None:
        """Create an empty table if it doesn't exist; otherwise validate its schema."""
        with self.transaction():
            if table in self:
                require_schema(
                    table, StructType.fromJson(self._entry(table)["schema"]), schema
                )
            else:
                self.create(table, schema)

    def drop(self, table: str) -> None:
        """Drop a table if it exists. Its folders stay on disk and are listed by ``unused_paths``."""
        with self.transaction():
            self._state["tables"].pop(table, None)

    def append(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> DataFrame:
        """Append rows to a table, creating it if needed. Return the new rows, read back from disk."""
        with self.transaction():
            if table not in self:
                self.create(table, df.schema, file_format)
            entry = self._entry(table)
            schema = StructType.fromJson(entry["schema"])
            require_schema(table, df.schema, schema)
            if df.columns != schema.names:
                df = df.select(*schema.names)
            folder_name = self.folder.new_name(f"{_TABLES}/{table}")
            df.write.save(
                self.folder.path_of(folder_name),
                entry["format"],
                partitionBy=partition_by,
            )
            entry["folders"].append(folder_name)
            return self._load(entry, [self.folder.path_of(folder_name)])

    def replace(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``df``, which may read from that table. Return the new table."""
        with self.transaction():
            self.create(table, df.schema, file_format)
            return self.append(table, df, partition_by=partition_by)

    def upsert(
        self, table: str, df: DataFrame, key: Sequence[str], newest_by: str
    ) -> None:
        """Upsert ``df``, which must be unique on ``key``, keeping the highest ``newest_by`` per key.

        Uses merge-on-read: only the given rows are written. Superseded rows are filtered out on
        read and dropped at the next compaction.
        """
        with self.transaction():
            self.append(table, df)
            self._entry(table).update(key=list(key), newest_by=newest_by)
            if len(self.paths(table)) > UPSERTS_BETWEEN_COMPACTIONS:
                self.compact(table)

    def compact(self, table: str) -> None:
        """Compact a table's accumulated small writes into a single folder."""
        with self.transaction():
            df = self.read(table)
            self._entry(table)["folders"] = []
            self.append(table, df)

    def rewrite_folders(
        self,
        table: str,
        names: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the table's folders whose basenames are in ``names``, applying ``transform`` to their rows."""
        with self.transaction():
            entry = self._entry(table)
            target_folders = [
                folder
                for folder in entry["folders"]
                if folder.rpartition("/")[2] in names
            ]
            if target_folders:
                entry["folders"] = [
                    folder
                    for folder in entry["folders"]
                    if folder not in target_folders
                ]
                self.append(
                    table,
                    transform(
                        self._load(
                            entry, list(map(self.folder.path_of, target_folders))
                        )
                    ),
                )

    def merge_small_folders(self) -> None:
        """For each table that exceeds ``MAX_FOLDERS``, compact the smaller half of its folders into one."""
        with self.transaction():
            for table, entry in self._state["tables"].items():
                if len(entry["folders"]) > MAX_FOLDERS:
                    small_folders = sorted(entry["folders"], key=self.folder.size_of)[
                        : MAX_FOLDERS // 2 + 1
                    ]
                    entry["folders"] = [
                        name for name in entry["folders"] if name not in small_folders
                    ]
                    self.append(
                        table,
                        self._load(
                            entry, list(map(self.folder.path_of, small_folders))
                        ),
                    )

    def _load(self, entry: dict[str, Any], paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
        return reader.format(entry["format"]).load(paths)

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self:
            raise LookupError(f"no table {table!r} in {self.folder.path}")
        return self._state["tables"][table]
