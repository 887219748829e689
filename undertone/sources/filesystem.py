"""Small-file I/O and directory listings on any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by a path or URI. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.own_names: set[str] = set()
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries unaware of Spark's default file system."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toString()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def names_in(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(name))
        )

    def empty_files(self) -> list[tuple[str, int]]:
        """Return the name and modification time (microseconds) of each non-hidden, zero-byte file."""
        empty = (
            entry
            for entry in self._fs.listStatus(self._child(""))
            if not entry.getLen() and entry.isFile()
        )
        file_info = (
            (entry.getPath().getName(), 1000 * entry.getModificationTime())
            for entry in empty
        )
        return [
            (name, mtime)
            for name, mtime in file_info
            if not name.startswith(("_", "."))
        ]

    def size_of(self, name: str) -> int:
        return self._fs.getContentSummary(self._child(name)).getLength()

    def new_name(self, parent: str) -> str:
        """Generate and track a unique subdirectory name for the caller to write to."""
        self.own_names.add(name := f"{parent}/{uuid.uuid4().hex}")
        return name

    def remove_own(self, name: str) -> None:
        """Delete a subdirectory named by this instance's ``new_name``. Raises ``KeyError`` for any other."""
        self.own_names.remove(name)
        self._fs.delete(self._child(name), True)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically via a rename. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(self.path_of(name))

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return self.path_of(name)

    def _child(self, name: str):
        return self._hadoop_path(self.path_of(name))
