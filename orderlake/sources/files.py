"""Marker file I/O on any file system that Spark can write tables to. Never deletes files."""

from __future__ import annotations

import posixpath
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed with the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(root).toString().rstrip("/")

    def contains(self, other: HadoopFolder) -> bool:
        """Return whether `other` is this directory or a subdirectory, comparing qualified paths."""
        return f"{other.path}/".startswith(f"{self.path}/")

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._locate(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._locate(pattern)) or []
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def listing(self, name: str) -> list[tuple[str, int, int]]:
        """List the path, size and modification time of a file or all files under a directory."""
        entries = self._files.listFiles(self._locate(name), True)
        files = []
        while entries.hasNext():
            entry = entries.next()
            files.append(
                (
                    entry.getPath().toString(),
                    entry.getLen(),
                    entry.getModificationTime(),
                )
            )
        return sorted(files)

    def modified_at(self, name: str) -> float:
        """Return a file's modification time in seconds since the epoch."""
        return (
            self._files.getFileStatus(self._locate(name)).getModificationTime() / 1000
        )

    def read(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, text: str = "", overwrite: bool = False) -> None:
        """Write a small text file."""
        stream = self._files.create(self._locate(name), overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self, name: str, text: str) -> bool:
        """Create a file if absent. Return whether it was created and reads back as `text`."""
        try:
            self.write(name, text)
        except Py4JJavaError:
            if self.exists(name):
                return False
            raise
        return self.read(name) == text

    def publish(self, name: str, text: str) -> None:
        """Write a file atomically by renaming a temporary file."""
        temp_name = posixpath.join(posixpath.dirname(name), f"draft-{uuid.uuid4().hex}")
        self.write(temp_name, text)
        if not self._files.rename(self._locate(temp_name), self._locate(name)):
            raise OSError(f"could not publish {self.path}/{name}")

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
