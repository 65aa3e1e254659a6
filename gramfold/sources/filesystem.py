"""Hadoop file system operations that DataFrame readers and writers do not provide."""

import uuid
from collections import defaultdict
from collections.abc import Container, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Names generated by this process, keyed by parent folder. ``remove_own`` deletes only these.
_owned_paths: defaultdict[str, set[str]] = defaultdict(set)


def join(folder: str, *names: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any output path already exists."""
    for path in paths:
        if FileSystem(spark, path).exists(path):
            raise FileExistsError(f"output already exists: {path}")


class FileSystem:
    """Wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, path: str) -> JavaObject:
        return self._path_class(str(path))

    @property
    def uri(self) -> str:
        return self._fs.getUri().toString()

    def mounted_path(self, path: str) -> str:
        """Return the local OS path for a path on a ``file:`` file system."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getLen()

    def create_empty(self, path: str) -> None:
        self._fs.create(self._path(path), False).close()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def rename(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(f"output already exists: {target}")
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def read_note(self, path: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, folder: str, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_path = join(folder, f".draft-{uuid.uuid4().hex}")
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_path, join(folder, name))

    def new_name(self, parent: str, prefix: str) -> str:
        """Generate a unique folder name in ``parent``, registered for cleanup by ``remove_own``."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        _owned_paths[parent].add(name)
        return name

    def remove_own(self, parent: str, keep: Container[str]) -> None:
        """Delete the folders this process registered in ``parent``, except those in ``keep``."""
        for name in [name for name in _owned_paths[parent] if name not in keep]:
            self._fs.delete(self._path(join(parent, name)), True)
            _owned_paths[parent].discard(name)

    def folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder in ``parent`` that is deleted on application exit."""
        folder = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder in ``parent`` that is deleted when the context exits."""
        folder = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def copy_together(self, parts: list[str], target: str) -> None:
        """Concatenate ``parts`` in order into a new file, copying through a fixed-size buffer."""
        copy_bytes = getattr(self._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with closing(self._fs.create(self._path(target), False)) as output:
            for part in parts:
                with closing(self._fs.open(self._path(part))) as stream:
                    copy_bytes(stream, output, 1 << 20)

    def can_splice(self, path: str) -> bool:
        """Check if the file system can concatenate files without copying data, as HDFS can."""
        return self._fs.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def splice(self, parts: list[str], target: str) -> None:
        """Move the blocks of non-empty ``parts`` to a new file in the same folder via ``concat``."""
        sources = self._gateway.new_array(self._path_class, len(parts))
        for index, part in enumerate(parts):
            sources[index] = self._path(part)
        self.create_empty(target)
        self._fs.concat(self._path(target), sources)
