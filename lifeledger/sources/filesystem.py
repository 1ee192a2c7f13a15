"""Metadata operations on Spark's configured file system. Datasets are not read or written here."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the fully qualified path, such as `hdfs://host/data`."""
        return self._fs.makeQualified(self._path).toString().rstrip("/")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def modified(self, name: str) -> datetime:
        """Return the modification time of the entry `name` as a naive UTC datetime."""
        mtime_ms = self._fs.getFileStatus(self._child(name)).getModificationTime()
        return datetime.fromtimestamp(mtime_ms / 1000, timezone.utc).replace(
            tzinfo=None
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def create_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create {self.path}")

    def create_temporary_folder(self) -> None:
        """Create this folder and mark it for deletion on application exit. Fail if it exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create_folder()
        self._fs.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete this folder now if this application created it with `create_temporary_folder`."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)

    @contextmanager
    def staging_folder(self) -> Iterator["Location"]:
        """Yield a new staging subfolder that is hidden from Spark readers and deleted after use."""
        name = f"_staging-{uuid.uuid4().hex}"
        staging = Location(self._spark, f"{self.path}/{name}")
        staging.create_folder()
        try:
            yield staging
        finally:
            self._fs.delete(self._child(name), True)

    def create_empty_file(self, name: str) -> None:
        self._fs.createNewFile(self._child(name))

    def write_note(self, name: str, text: str) -> None:
        """Write a small sidecar metadata file, such as a checksum. Fail if it exists."""
        with closing(self._fs.create(self._child(name), False)) as stream:
            stream.write(bytearray(text.encode()))

    def read_note(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move_in(self, source: str, name: str) -> None:
        """Move `source` into this folder as `name`. Fail if the target exists."""
        target = self._child(name)
        if self._fs.exists(target):
            raise FileExistsError(f"{self.path}/{name}")
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._new_path(source), target):
            raise OSError(f"cannot move {source} to {self.path}/{name}")

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")
