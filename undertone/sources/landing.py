"""I/O for the crawler's landing zone: JSON files and the log of completed videos."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from undertone.schemas import RAW_TABLES
from undertone.session import clone_session
from undertone.sources.filesystem import Folder
from undertone.sources.raw import file_stream_reader

# file_id gives the arrival order: the file name's numeric prefix, or else its modification time.
_FILE_COLUMNS = (
    """coalesce(try_cast(regexp_extract(file_name, '^(-?[0-9]+)[._-]') AS BIGINT), modified) AS file_id""",
    "file_name",
    "body",
)
_METADATA_COLUMNS = (
    "_metadata.file_name",
    "unix_micros(_metadata.file_modification_time) AS modified",
)
_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


class FileListing(NamedTuple):
    """Rows for zero-byte files, which Spark's readers skip, and whether all files are uncompressed ``.json``."""

    empty_files: DataFrame
    is_plain: bool


def _build_small_files_session(spark: SparkSession) -> SparkSession:
    """Create a session tuned to list or read hundreds of small (few KB) files per task."""
    listing_parallelism = 2 * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
    }
    return clone_session(spark, settings)


def read_document_files(
    spark: SparkSession, paths: str | list[str], one_per_line: bool = False
) -> DataFrame:
    """Read one ``(file_id, file_name, body)`` row per JSON document.

    An empty file yields one row, or none if ``one_per_line`` is set. Bodies are kept as text so
    that malformed documents can be quarantined unchanged; ``operators.documents`` parses them
    against the declared schemas.
    """
    reader = _build_small_files_session(spark).read
    if one_per_line:
        return _select_documents(reader.text(paths), "value")
    listing = list_document_files(spark, paths)
    return _read_whole_files(reader, paths, listing.is_plain).union(listing.empty_files)


def _select_documents(files_df: DataFrame, body_expr: str) -> DataFrame:
    return files_df.selectExpr(*_METADATA_COLUMNS, f"{body_expr} AS body").selectExpr(
        *_FILE_COLUMNS
    )


def _read_whole_files(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str], is_plain: bool
) -> DataFrame:
    """Read one row per file. Only the text reader decompresses, but it opens files several times slower."""
    if is_plain:
        return _select_documents(
            reader.format("binaryFile").schema(_BINARY_FILE).load(paths),
            "string(content)",
        )
    return _select_documents(reader.text(paths, wholetext=True), "value")


def list_document_files(spark: SparkSession, paths: str | list[str]) -> FileListing:
    """List each directory in its own task, falling back to per-file Hadoop calls if Arrow can't access it."""

    def list_with_arrow(uri: str) -> tuple[list[tuple[str, int]] | None, bool]:
        try:
            filesystem, root = FileSystem.from_uri(uri)
            entries = filesystem.get_file_info(FileSelector(root))
        except (OSError, pa.ArrowException):
            return None, False
        visible = [
            entry for entry in entries if not entry.base_name.startswith(("_", "."))
        ]
        # Truncate modification times to millisecond precision to match Spark's readers.
        empty = [
            (file.base_name, file.mtime_ns // 10**6 * 1000)
            for file in visible
            if file.is_file and not file.size
        ]
        return empty, all(
            entry.is_file and entry.extension == "json" for entry in visible
        )

    folders = [
        Folder(spark, path) for path in ([paths] if isinstance(paths, str) else paths)
    ]
    uris = spark.sparkContext.parallelize(
        [folder.uri() for folder in folders], max(len(folders), 1)
    )
    listings = uris.map(list_with_arrow).collect()
    records = [
        {"file_name": name, "modified": mtime}
        for folder, (empty, _) in zip(folders, listings)
        for name, mtime in (folder.empty_files() if empty is None else empty)
    ]
    arrow_table = pa.Table.from_pylist(
        records, pa.schema({"file_name": pa.string(), "modified": pa.int64()})
    )
    empty_files_df = (
        spark.createDataFrame(arrow_table)
        .selectExpr("*", "'' AS body")
        .selectExpr(*_FILE_COLUMNS)
    )
    return FileListing(empty_files_df, all(is_plain for _, is_plain in listings))


def write_document_files(
    files_df: DataFrame, output_dir: str, name_expr: str = "file_name"
) -> None:
    """Write each ``body`` to a file in a new directory, from the executors. ``name_expr`` is a SQL expression."""
    target = Folder(files_df.sparkSession, output_dir)
    if target.names_in():
        raise FileExistsError(output_dir)
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        filesystem.create_dir(root)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_output_stream(
                f"{root}/{row['name']}", compression=None
            ) as file:
                file.write(row["body"])
        yield from ()

    output_df = files_df.selectExpr(
        f"replace({name_expr}, '/', '_') AS name", "binary(nvl(body, '')) AS body"
    )
    output_df.mapInArrow(write_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()
    target.create_text("_SUCCESS", "")


def stream_document_files(
    spark: SparkSession, path: str, files_per_batch: int, is_plain: bool = False
) -> DataFrame:
    """Stream multi-line JSON files from a directory, excluding the empty files in its ``FileListing``."""
    return _read_whole_files(
        file_stream_reader(_build_small_files_session(spark), files_per_batch),
        path,
        is_plain,
    )


def read_done_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the untrimmed log lines into a ``bvid`` column. A missing log yields an empty DataFrame."""
    if not Folder(spark, path).exists():
        return spark.createDataFrame([], RAW_TABLES["done_log"])
    return spark.read.text(path, lineSep="\n").toDF("bvid")
