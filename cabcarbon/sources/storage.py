"""File metadata, directory operations and small-file I/O on any Hadoop-compatible file system."""

import re
from collections.abc import Callable
from contextlib import closing
from functools import cached_property
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Directories created by this process. Only these are ever deleted.
_own_folders: set[str] = set()


class ChecksumMismatchError(OSError):
    """Raised when a file does not match its checksum, for example during a concurrent write."""


class Storage:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._java = spark._jvm.org.apache
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._java.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(self._settings)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the encoded URI as it appears in Spark's ``_metadata.file_path`` column."""
        return self._path(self.absolute(path)).toUri().toString()

    @staticmethod
    def path_of(uri: str) -> str:
        """Decode a URI returned by :meth:`uri` back into a path."""
        return unquote(uri)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def stamp(self, path: str) -> str | None:
        """Return a file or directory's ``<bytes>@<mtime>`` fingerprint, or ``None`` if missing."""
        hadoop_path = self._path(path)
        if not self._files.exists(hadoop_path):
            return None
        status = self._files.getFileStatus(hadoop_path)
        if status.isFile():
            return f"{status.getLen()}@{status.getModificationTime()}"
        # Object store directories have no modification time, so also check the first part file.
        entries = status, *self._files.listStatus(hadoop_path)[:1]
        mtimes = [entry.getModificationTime() for entry in entries]
        return f"{self.size(path)}@{max(mtimes)}"

    def names_in(self, directory: str) -> list[str]:
        """List the names in a directory, if it exists, skipping those starting with _ or a dot."""
        hadoop_path = self._path(directory)
        entries = (
            self._files.listStatus(hadoop_path)
            if self._files.exists(hadoop_path)
            else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def folders_below(self, root: str, depth: int) -> list[str]:
        """List the relative paths ``depth`` levels below ``root``. Depth 0 returns ``[""]``."""
        paths = [""]
        for _ in range(depth):
            paths = [
                f"{parent}/{name}"
                for parent in paths
                for name in self.names_in(root + parent)
            ]
        return [path.removeprefix("/") for path in paths]

    def make_folder(self, directory: str) -> None:
        self._files.mkdirs(self._path(directory))

    def make_own_folder(self, directory: str) -> None:
        """Create a new directory owned by this process, which :meth:`remove_if_own` may delete."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self.make_folder(directory)
        _own_folders.add(directory)

    def is_own(self, directory: str) -> bool:
        return directory in _own_folders

    def remove_if_own(self, directory: str) -> None:
        """Delete a directory only if this process created it with :meth:`make_own_folder`."""
        if self.is_own(directory):
            self._files.delete(self._path(directory), True)
            _own_folders.discard(directory)

    def move(self, source: str, target: str) -> None:
        target_path = self._path(target)
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def parquet_layout(self, path: str) -> str:
        """Return the footer schema of a Parquet file, or of a directory's first part file.

        Raises:
            OSError: If there is no readable footer.
        """
        try:
            for part in self._files.listStatus(self._path(path)):
                if not part.getPath().getName().startswith(("_", ".")):
                    with closing(self._open_parquet(part)) as reader:
                        return reader.getFileMetaData().getSchema().toString()
        except (Py4JJavaError, PySparkException) as error:
            raise OSError(str(getattr(error, "java_exception", error))) from error
        raise OSError("The folder holds no Parquet file")

    @cached_property
    def _open_parquet(self) -> Callable[[JavaObject], JavaObject]:
        parquet = self._java.parquet
        options = parquet.HadoopReadOptions.builder(self._settings).build()
        open_file = parquet.hadoop.ParquetFileReader.open
        to_input_file = parquet.hadoop.util.HadoopInputFile.fromStatus
        return lambda status: open_file(to_input_file(status, self._settings), options)

    def read_bytes(self, path: str) -> bytes:
        try:
            with closing(self._files.open(self._path(path))) as stream:
                return bytes(stream.readAllBytes())
        except Py4JJavaError as error:
            if re.search(
                "(Checksum|EOF)Exception", error.java_exception.getClass().getName()
            ):
                raise ChecksumMismatchError(path) from error
            raise

    def write_bytes(self, path: str, content: bytes) -> None:
        with closing(self._files.create(self._path(path), True)) as stream:
            stream.write(content)

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())
