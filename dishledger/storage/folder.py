"""Folder operations on any file system that Spark is configured for."""

from __future__ import annotations

import json
import uuid
from itertools import islice
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A thin wrapper around a Hadoop path, for file operations that a DataFrame writer lacks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._switches: dict[str, int] = {}

    def _at(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob, relative to the folder."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._at(pattern)) or []
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        ]

    def last_name(self, pattern: str) -> str | None:
        matches = self._files.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size_if_fewer_files_than(self, limit: int) -> tuple[int, int] | None:
        """Return the data file count and total bytes. Stop and return None at ``limit`` files."""
        sizes = []
        stack = [self._files.getFileStatus(self._at(""))]
        while stack and len(sizes) < limit:
            status = stack.pop()
            if status.isFile():
                sizes.append(status.getLen())
                continue
            entries = self._files.listStatus(status.getPath())
            visible = (
                entry for entry in entries if entry.getPath().getName()[0] not in "_."
            )
            stack += islice(visible, limit)
        return (len(sizes), sum(sizes)) if len(sizes) < limit else None

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def file_stamp(self) -> str | None:
        """Return a fingerprint of modification time and size, or None if the path isn't a file."""
        status = self._files.getFileStatus(self._at(""))
        return (
            f"{status.getModificationTime()}-{status.getLen()}"
            if status.isFile()
            else None
        )

    def current(self, name: str, default: Any = None) -> Any:
        """Return the latest version of the JSON value ``name``, or ``default`` if there is none."""
        version = self._last_switch(name)
        return (
            self.read_json(_format_numbered_path(name, version)) if version else default
        )

    def switch(self, name: str, value: Any) -> None:
        """Write the next version of ``name`` to a new file, as overwrites are rarely atomic."""
        self.write_json(_format_numbered_path(name, self._last_switch(name) + 1), value)

    def _last_switch(self, name: str) -> int:
        """Find the latest version by exponential search from the cached one, to avoid a listing."""
        version, step = self._switches.get(name, 0), 1
        while step:
            if self.exists(_format_numbered_path(name, version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._switches[name] = version
        return version

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        self.write_bytes(name, json.dumps(value, indent=1, sort_keys=True).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically."""
        staging_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._files.create(self._at(staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or folder to its final name. Fails if the target exists."""
        target = self._at(name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._at(staging_name), target
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def make_temporary(self, prefix: str) -> TemporaryFolder:
        name = f"{prefix}-{uuid.uuid4().hex}"
        return TemporaryFolder(self._files, self._at(name), f"{self.path}/{name}")


class TemporaryFolder:
    """A new, uniquely named folder that is deleted on ``remove`` or when the application exits."""

    def __init__(self, file_system: Any, hadoop_path: Any, path: str) -> None:
        self.path = path
        self._files = file_system
        self._location = hadoop_path
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)

    def remove(self) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


def _format_numbered_path(name: str, version: int) -> str:
    return f"{name}/{version:010d}.json"
