"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import copy
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, suppress

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1024 * 1024


class Location:
    """A file or directory on HDFS, an object store or the local file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        hadoop_path = self._hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    @property
    def uri_path(self) -> str:
        """The absolute path without scheme or host, encoded as in ``_metadata.file_path``."""
        return self._path.toUri().getRawPath()

    @property
    def mounted_path(self) -> str | None:
        """The OS path, or ``None`` if this location is not on a locally mounted file system."""
        uri = self._path.toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def require(self, description: str) -> "Location":
        """Return this location, or raise ``FileNotFoundError`` with ``description`` if missing."""
        if not self.exists():
            raise FileNotFoundError(f"no {description} at {self}")
        return self

    def names(self) -> list[str]:
        """List non-hidden entries, numbered ones in numeric order; empty if the path is missing."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        visible_names = [name for name in names if not name.startswith(("_", "."))]
        return sorted(visible_names, key=lambda name: (len(name), name))

    def file_sizes(self) -> Iterator[tuple[str, int]]:
        """Yield the relative path and size of this file, or of every file under this directory.

        Mounted directories are listed through the OS to avoid several JVM calls per entry.
        """
        if (local_path := self.mounted_path) and os.path.isdir(local_path):
            yield from _mounted_file_sizes(local_path)
            return
        pending = [("", self._path)]
        while pending:
            prefix, directory = pending.pop()
            for status in self._system.listStatus(directory):
                path = status.getPath()
                if status.isDirectory():
                    pending.append((f"{prefix}{path.getName()}/", path))
                else:
                    yield prefix + path.getName(), status.getLen()

    def remove(self) -> None:
        """Delete a directory recursively. Use only on directories created by the current run."""
        self._system.delete(self._path, True)

    def size_in_bytes(self) -> int:
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, parts: Iterable["str | Location"], *, replace: bool) -> None:
        """Atomically write one UTF-8 file by concatenating strings and other files.

        Source files are streamed through a fixed-size buffer, so they can be of any size.

        Raises:
            FileExistsError: if the target is a directory, or is a file and ``replace`` is false.
        """
        if self.exists() and not (replace and self.is_file()):
            raise FileExistsError(f"{self} exists and may not be replaced")
        temp_path = self._hadoop.fs.Path(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        with closing(self._system.create(temp_path)) as target:
            for part in parts:
                if isinstance(part, str):
                    target.write(part.encode())
                else:
                    with closing(part._system.open(part._path)) as source:
                        self._hadoop.io.IOUtils.copyBytes(
                            source, target, _COPY_BUFFER_BYTES
                        )
        rename = self._hadoop.fs.Options.Rename
        options = self.spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE if replace else rename.NONE
        context = self._hadoop.fs.FileContext.getFileContext(
            temp_path.toUri(), self._system.getConf()
        )
        context.rename(temp_path, self._path, options)


def validate_export_folder(spark: SparkSession, path: str, suffix: str) -> str:
    """Return ``path`` if it is new, empty, or contains only part files ending in ``suffix``.

    Raises:
        FileExistsError: if it contains anything else, so a mistyped path cannot cause data loss.
    """
    for name in Location(spark, path).names():
        if not (name.startswith("part-") and name.endswith(suffix)):
            raise FileExistsError(f"{path} is not an earlier export: it holds {name!r}")
    return str(path)


def _mounted_file_sizes(directory: str, prefix: str = "") -> Iterator[tuple[str, int]]:
    """Yield file paths and sizes. Like Hadoop, skip checksum files and entries deleted mid-scan."""
    with suppress(FileNotFoundError), os.scandir(directory) as entries:
        for entry in entries:
            if entry.is_dir():
                yield from _mounted_file_sizes(entry.path, f"{prefix}{entry.name}/")
            elif not (entry.name.startswith(".") and entry.name.endswith(".crc")):
                with suppress(FileNotFoundError):
                    yield prefix + entry.name, entry.stat().st_size
