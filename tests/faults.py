"""Helpers that simulate cluster conditions: crashes, and data too large to collect or broadcast."""

from contextlib import contextmanager, suppress
from pathlib import Path
from unittest.mock import patch

import pytest

from undertone.session import session_settings
from undertone.sources.store import Store


@contextmanager
def crash_after_writing(table: str, nth: int = 1):
    """Inject a crash between the table's nth write and its commit, and assert that the block raises."""
    original_append, written_tables = Store.append, []

    def append_then_crash(store, name, *args, **kwargs):
        with store.transaction():
            result = original_append(store, name, *args, **kwargs)
            written_tables.append(name)
            if written_tables.count(table) == nth:
                raise RuntimeError("crash made by the test")
            return result

    with patch.object(Store, "append", append_then_crash):
        with pytest.raises(Exception, match="crash made by the test"):
            yield


@contextmanager
def watching_writes():
    """Yield a list that records the table name of each ``Store.append`` call."""
    original_append, written_tables = Store.append, []

    def record_and_append(store, name, *args, **kwargs):
        written_tables.append(name)
        return original_append(store, name, *args, **kwargs)

    with patch.object(Store, "append", record_and_append):
        yield written_tables


def large_data_conf(spark, partitions: int = 7):
    """Disable automatic broadcast joins and partition coalescing to mimic query plans for large data."""
    return session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": str(partitions),
        },
    )


@contextmanager
def watching_shuffles(spark):
    """Yield a list that is populated on exit with the size of each new shuffle file still on disk."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files, sizes = list_shuffle_files(), []
    yield sizes
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            sizes.append(file.stat().st_size)
