"""Read and write small metadata files on the cluster's file system through Spark's Hadoop client."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by a path or URI. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, uri: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(uri))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._system.makeQualified(root).toString()

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def list(self, name: str) -> list[str]:
        """Return the sorted non-hidden entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(name))
        )
        return sorted(entry for entry in names if not entry.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> bool:
        """Atomically create a file if it does not exist, and return whether it was created.

        Exactly one concurrent writer succeeds. Local and mounted disks use a hard link, since a rename would overwrite
        an existing file. Other file systems must provide a rename that fails if the target exists, as HDFS does.
        """
        temp_name = f"{name.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        if self.uri.startswith("file:"):
            root = Path(self.uri.removeprefix("file:"))
            return _link_if_absent(root / temp_name, root / name, content)
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        return not self.exists(name) and self._system.rename(
            self._path(temp_name), self._path(name)
        )


def _link_if_absent(temp_path: Path, target_path: Path, content: bytes) -> bool:
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_bytes(content)
    try:
        target_path.hardlink_to(temp_path)
    except FileExistsError:
        return False
    finally:
        temp_path.unlink()
    return True
