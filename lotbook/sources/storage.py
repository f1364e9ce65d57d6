"""Directory operations on any file system that Spark supports: local, HDFS or an object store."""

import re
from collections.abc import Callable, Iterator
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

GLOB_CHARACTERS = "\\*?[]{}"


def literal_path(path: str) -> str:
    """Escape the glob characters in a path, because Spark's readers treat paths as patterns."""
    return "".join(f"\\{char}" if char in GLOB_CHARACTERS else char for char in path)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop file system and the fully qualified form of a path."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Convert a qualified Hadoop path to a PyArrow file system and path, for tasks that open files directly."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(/.*)", qualified_path, re.DOTALL
    ).groups()
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}{quote(path)}"
    )


class Folder:
    """File operations on paths relative to a root directory. Nothing is ever deleted or overwritten."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._files, self._root = resolve_hadoop_path(spark, root)
        self.root: str = self._root.toString().rstrip("/")

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}" if relative_path else self.root

    def uri_prefix(self) -> str:
        """Return the URL-encoded part of a file's URI between the scheme and the relative path."""
        uri = self._root.toUri()
        return f"{uri.getRawAuthority() or ''}{uri.getRawPath().rstrip('/')}/"

    def exists(self, relative_path: str) -> bool:
        return self._files.exists(self._at(relative_path))

    def create_folder(self, relative_path: str) -> None:
        self._files.mkdirs(self._at(relative_path))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in ascending order."""
        return [self._name_of(status) for status in self._glob(pattern)]

    def descending(self, pattern: str) -> Iterator[str]:
        """Iterate over the same paths as `matching` in descending order, fetching each lazily."""
        return map(self._name_of, reversed(self._glob(pattern)))

    def walk(
        self, relative_path: str, should_skip_dir: Callable[[str], bool]
    ) -> Iterator[str]:
        """Yield files recursively, one listing at a time, skipping directories whose name matches the predicate."""
        for status in self._files.listStatus(self._at(relative_path)):
            entry = self._name_of(status)
            if not status.isDirectory():
                yield entry
            elif not should_skip_dir(entry.rpartition("/")[2]):
                yield from self.walk(entry, should_skip_dir)

    def read_text(self, relative_path: str) -> str:
        stream = self._files.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._at(relative_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def copy(self, source: str, destination: str) -> None:
        """Copy a file. The destination must not exist."""
        copy_file = self._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy_file(
            self._files,
            self._at(source),
            self._files,
            self._at(destination),
            False,
            False,
            self._files.getConf(),
        )

    def rename(self, source: str, destination: str) -> None:
        """Move a fully written file or directory to its final path, which must not exist."""
        destination_path = self._at(destination)
        if self._files.exists(destination_path):
            raise FileExistsError(self.path(destination))
        self._files.mkdirs(destination_path.getParent())
        if not self._files.rename(self._at(source), destination_path):
            raise OSError(
                f"could not rename {self.path(source)} to {self.path(destination)}"
            )

    def _at(self, relative_path: str):
        return self._new_path(self.path(relative_path))

    def _glob(self, pattern: str):
        return (
            self._files.globStatus(
                self._new_path(f"{literal_path(self.root)}/{pattern}")
            )
            or []
        )

    def _name_of(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.root}/")
