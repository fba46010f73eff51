"""Directory operations on any Hadoop-compatible file system."""

import re
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

# Metadata entries that Spark and Hadoop write alongside data files.
_WRITER_METADATA_PATTERN = re.compile(r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc")


class Folder:
    """A directory on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_type(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists. Defaults to the directory itself."""
        return self._system.exists(self._entry(name))

    def has_data(self, name: str) -> bool:
        """Return whether a subdirectory contains any entries that Spark would read."""
        visible_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter("[!_.]*")
        return (
            self.exists(name)
            and len(self._system.listStatus(self._entry(name), visible_filter)) > 0
        )

    def names(self, name: str = "") -> list[str]:
        """List the directory or a subdirectory by name, excluding entries Spark treats as hidden."""
        if not self.exists(name):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._entry(name))
        )
        return sorted(
            entry for entry in entry_names if not entry.startswith(("_", "."))
        )

    def depth(self) -> int:
        """Return the number of path components before the first one containing a wildcard."""
        return self._path_type(re.sub(r"/[^/]*[*?\[{].*", "/", self.path)).depth()

    def hidden_entries(self) -> list[str]:
        """Return the relative paths of data that Spark readers would skip as hidden.

        ``self.path`` may also be a file or a glob pattern.
        """

        def glob(pattern: str):
            return self._system.globStatus(self._path_type(pattern)) or []

        parent, _, name_pattern = self.path.rpartition("/")
        hidden_statuses = [
            status
            for status in (
                glob(f"{parent}/[_.]*") if re.match(r"[_.*?\[]", name_pattern) else []
            )
            if status.isFile() and fnmatchcase(status.getPath().getName(), name_pattern)
        ]
        dir_pattern = self.path
        while glob(f"{dir_pattern}/*"):
            hidden_statuses += glob(f"{dir_pattern}/[_.]*")
            dir_pattern += "/[!_.]*"
        depth = self.depth()
        split_paths = (
            status.getPath().toUri().getPath().split("/")[1:]
            for status in hidden_statuses
        )
        return sorted(
            "/".join(parts[depth:] or parts[-1:])
            for parts in split_paths
            if not _WRITER_METADATA_PATTERN.fullmatch(parts[-1])
        )

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._entry(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(self.child(new_name))
        if not self._system.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not rename {self.child(name)} to {new_name}")

    def create(self, name: str = "") -> None:
        """Create a subdirectory, or the directory itself if no name is given."""
        self._system.mkdirs(self._entry(name))

    def _entry(self, name: str):
        return self._path_type(self.child(name))


class TemporaryFolder(Folder):
    """A directory created on construction and deleted on application exit, if not removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._system.deleteOnExit(self._entry(""))

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.cancelDeleteOnExit(self._entry(""))
        self._system.delete(self._entry(""), True)
