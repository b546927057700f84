"""Access individual files on shared storage by name, from the driver or executors.

Spark's readers skip empty files and names that start with `_` or a dot, and its writers generate
their own file names. Zones must preserve file names, so they use Arrow file systems instead:
local and mounted paths, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>.*)", re.DOTALL
)

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _get_hadoop_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


class Folder:
    """A folder identified by a fully qualified Hadoop URI. It does not have to exist yet.

    Arrow connects lazily on first file access, so a folder that is only read and written through
    Spark can be on any file system that Spark supports.
    """

    def __init__(self, uri: str):
        self.uri = uri.rstrip("/")

    @cached_property
    def _in_arrow(self) -> tuple[fs.FileSystem, str]:
        scheme, host, path = _URI.fullmatch(self.uri).group("scheme", "host", "path")
        root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host or ''}/"
        arrow_fs, root = fs.FileSystem.from_uri(root_uri)
        return arrow_fs, root.rstrip("/") + path

    @property
    def _fs(self) -> fs.FileSystem:
        return self._in_arrow[0]

    @property
    def _path(self) -> str:
        return self._in_arrow[1]

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        """Resolve `path` as Spark does, using the default file system if it has no scheme."""
        hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
        return cls(hadoop_fs.makeQualified(hadoop_path).toString())

    def __truediv__(self, name: str) -> Folder:
        return Folder(f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.uri!r})"

    def make(self) -> Folder:
        """Create the folder and any missing parents."""
        self._fs.create_dir(self._path)
        return self

    def required(self) -> Folder:
        """Return the folder, raising if it is missing so a mistyped path is not treated as empty."""
        if self._fs.get_file_info(self._path).type != fs.FileType.Directory:
            raise FileNotFoundError(f"There is no folder {self.uri}.")
        return self

    def holds(self, name: str) -> bool:
        """Return whether the folder contains a file with this name."""
        return self._fs.get_file_info(f"{self._path}/{name}").is_file

    def files(self) -> list[fs.FileInfo]:
        """List files non-recursively, returning an empty list if the folder does not exist."""
        entries = self._fs.get_file_info(
            fs.FileSelector(self._path, allow_not_found=True)
        )
        return [entry for entry in entries if entry.is_file]

    def subfolders(self) -> list[Folder]:
        """List the immediate subfolders, sorted by name."""
        entries = self._fs.get_file_info(fs.FileSelector(self._path))
        return [
            self / name
            for name in sorted(e.base_name for e in entries if not e.is_file)
        ]

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._fs.open_input_file(f"{self._path}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it to `name` on success.

        A failed or duplicate task attempt therefore never leaves a partial file under that name.
        """
        temp_path = f"{self._path}/.draft-{uuid.uuid4().hex}"
        with self._fs.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self._fs.move(temp_path, f"{self._path}/{name}")


class ScratchFolder(Folder):
    """A uniquely named temporary folder. This is the only kind of path the library deletes."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(f"{parent.uri}/{prefix}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Delete the folder recursively."""
        hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(
            SparkSession.active(), self.uri
        )
        hadoop_fs.delete(hadoop_path, True)


def write_if_absent(
    spark: SparkSession, folder: Folder, name: str, content: bytes
) -> bool:
    """Atomically write a file unless it already exists, and return whether it was written.

    Exactly one concurrent writer succeeds on local and mounted storage and on HDFS. An object
    store provides this guarantee only if its rename operation does.
    """
    temp_folder = ScratchFolder(folder, ".draft").make()
    try:
        with temp_folder.create(name) as stream:
            stream.write(content)
        temp_uri = f"{temp_folder.uri}/{name}"
        target_uri = f"{folder.uri}/{name}"
        if not target_uri.startswith("file:"):
            hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, target_uri)
            is_absent = not hadoop_fs.exists(hadoop_path)
            return is_absent and hadoop_fs.rename(
                _get_hadoop_fs_and_path(spark, temp_uri)[1], hadoop_path
            )
        # Unlike a local rename, a hard link never overwrites its target.
        os.link(temp_uri.removeprefix("file:"), target_uri.removeprefix("file:"))
        return True
    except FileExistsError:
        return False
    finally:
        temp_folder.discard()
