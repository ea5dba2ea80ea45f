"""File and directory operations on any file system accessible to the Spark session."""

import re
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool


def join(directory: str, *parts: str) -> str:
    """Join path components onto a directory. Supports plain paths and URIs."""
    return "/".join([str(directory).rstrip("/"), *parts])


def split(path: str) -> tuple[str, str]:
    """Split a path into its parent directory and base name."""
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    return (parent + separator or "."), name


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Hadoop treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Storage:
    """Wrapper around the Hadoop file system for a path, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(path).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def entries(self, directory: str) -> list[DirectoryEntry]:
        """List a directory's immediate children sorted by name, or return [] if it is missing."""
        if not self.exists(directory):
            return []
        statuses = self._files.listStatus(self._path(directory))
        return sorted(
            DirectoryEntry(status.getPath().getName(), status.isDirectory())
            for status in statuses
        )

    def has_partitions(self, directory: str) -> bool:
        """Return whether a directory contains any Hive-style ``column=value`` entries."""
        return bool(
            self._files.globStatus(self._path(join(escape_glob(directory), "*=*")))
        )

    def depth(self, directory: str) -> int:
        """Return the number of components in the directory's absolute path."""
        return self._files.makeQualified(self._path(directory)).depth()

    def holds_input_of(self, directory: str, df: DataFrame) -> bool:
        """Return whether any of the DataFrame's input files are under the directory."""
        uri_prefix = (
            self._files.makeQualified(self._path(directory)).toUri().toString() + "/"
        )
        # Concatenate the paths in the JVM to avoid one Py4J call per file.
        array_utils = getattr(
            df.sparkSession._jvm, "org.apache.commons.lang3.ArrayUtils"
        )
        input_uris = array_utils.toString(df._jdf.inputFiles())
        return _normalize_uris(uri_prefix) in _normalize_uris(input_uris)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, raising ``FileExistsError`` if the target already exists."""
        target_path = self._path(target)
        if self._files.exists(target_path):
            raise FileExistsError(target)
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(directory))

    def write_text(self, path: str, text: str) -> None:
        """Write UTF-8 text to a new file using ``write_bytes``."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_path = f"{path}.draft"
        stream = self._files.create(self._path(temp_path))
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Create a uniquely named directory under ``parent``."""
        path = join(parent, f"{prefix}-{uuid4().hex}")
        self.make_folder(path)
        return OwnFolder(path, self._files, self._path(path))


class OwnFolder:
    """A directory created by ``Storage.new_folder``, the only kind that this library deletes."""

    def __init__(self, location: str, file_system, hadoop_path):
        self.location = location
        self._files = file_system
        self._path = hadoop_path

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Recursively delete the directory when the Spark application ends."""
        self._files.deleteOnExit(self._path)


def _normalize_uris(uris: str) -> str:
    """Normalize URIs without a host, which may have one slash or three, to a single slash."""
    return uris.replace(":///", ":/")
