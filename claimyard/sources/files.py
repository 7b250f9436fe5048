"""File system operations not provided by Spark's readers and writers.

These use the Hadoop FileSystem API, so they work on any storage the session can access.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_tools = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._root = self._path_class(path)
        self._store = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority."""
        return self._store.makeQualified(self._root).toString()

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def has(self, name: str) -> bool:
        """Return whether the file or folder ``name`` exists."""
        return self._store.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of the file or folder ``name``."""
        return self._store.getContentSummary(self._child(name)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of all entries matching a glob pattern."""
        statuses = self._store.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def fullest(self, dir_glob: str, pattern: str) -> int:
        """Return the maximum count of glob ``pattern`` matches per folder matching ``dir_glob``."""
        paths = (
            status.getPath() for status in self._store.globStatus(self._child(dir_glob))
        )
        counts = (
            len(self._store.globStatus(self._path_class(path, pattern)))
            for path in paths
        )
        return max(counts, default=0)

    def files_within(self, pattern: str) -> list[str]:
        """Recursively list relative paths of files that match a glob or are under a match."""
        root, paths, prefix = self.uri, set(), ""
        while self._store.globStatus(self._child(f"{prefix}*")):
            for entry in self._store.globStatus(self._child(prefix + pattern)):
                files = self._store.listFiles(entry.getPath(), True)
                while files.hasNext():
                    paths.add(
                        files.next().getPath().toString().removeprefix(root).lstrip("/")
                    )
            prefix += "*/"
        return sorted(paths)

    def copy(self, name: str, target: Folder, new_name: str) -> None:
        """Copy a file into another folder."""
        src = (self._store, self._child(name))
        dst = (target._store, target._child(new_name))
        self._file_tools.copy(*src, *dst, False, self._store.getConf())

    def write(self, name: str, text: str = "") -> None:
        """Write a small text file."""
        stream = self._store.create(self._child(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read(self, name: str) -> str:
        """Read a small text file."""
        stream = self._store.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class OwnedFolder(Folder):
    """A folder created by this instance, which is therefore allowed to delete it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self._store.exists(self._root):
            raise FileExistsError(path)
        self._store.mkdirs(self._root)

    def remove(self, name: str | None = None) -> None:
        """Recursively delete the entry ``name``, or the whole folder if no name is given."""
        self._store.delete(self._child(name) if name else self._root, True)
