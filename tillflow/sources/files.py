"""Folder utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


def _parse_int_tuple(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split("_")))


class Folder:
    """A minimal wrapper around a path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike[str]):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)

    @cached_property
    def _location(self):
        return self._java_class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._location)

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._location)
        return self

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        # Fetch the listing as a single "{path,path}" string to avoid several Py4J calls per entry.
        statuses = self._system.listStatus(self._location)
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        names = (
            f",{listing}".split(f",{paths[0].getParent().toString()}/")[1:]
            if listing
            else []
        )
        return sorted(name for name in names if name.startswith(prefix))

    def size(self) -> int:
        """Return the total size in bytes of the files at or under this path."""
        return self._system.getContentSummary(self._location).getLength()

    def move_to(self, target: Folder) -> None:
        """Atomically rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._location.getParent())
        if not self._system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remember(self, name: str, default: str) -> str:
        """Return the value stored in this folder under ``name``, initializing it to ``default`` if absent."""
        if entries := self.names(f"{name}="):
            return entries[0].removeprefix(f"{name}=")
        (self / f"{name}={default}").create()
        return default

    def last_step(self, initial_state: Sequence[int]) -> tuple[int, ...]:
        """Return the state saved by the last ``step``, or ``initial_state`` if there is none."""
        return (
            _parse_int_tuple(entries[0].rpartition("=")[2])
            if (entries := self.names())
            else tuple(initial_state)
        )

    def step(
        self,
        name: str,
        initial_state: Sequence[int],
        update: Callable[[tuple[int, ...]], Sequence[int]],
    ) -> tuple[tuple[int, ...], tuple[int, ...]]:
        """Update the small integer tuple stored in this folder and return the old and new state.

        Retrying the last step is idempotent: the same ``name`` leaves the state unchanged and returns the same result.
        """
        entry = next(iter(self.names()), "")
        if entry.partition("=")[0] != name:
            old_state = (
                _parse_int_tuple(entry.rpartition("=")[2])
                if entry
                else tuple(initial_state)
            )
            new_entry = "=".join(
                [
                    name,
                    *(
                        "_".join(map(str, state))
                        for state in (old_state, update(old_state))
                    ),
                ]
            )
            if entry:
                (self / entry).move_to(self / new_entry)
            else:
                (self / new_entry).create()
            entry = new_entry
        _, old_state, new_state = entry.split("=")
        return _parse_int_tuple(old_state), _parse_int_tuple(new_state)

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def put_text(self, name: str, text: str) -> None:
        """Create a small text file atomically so that readers never see a partial write."""
        temp_file = self / f"_draft-{uuid4().hex}"
        stream = self._system.create(temp_file._location, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self / name)


class TemporaryFolder(Folder):
    """A temporary folder with a unique random name. The library never deletes any other folders.

    When used as a context manager, the folder and any remaining contents are deleted on exit.
    """

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")

    def remove_when_application_ends(self) -> None:
        """Mark the existing folder for deletion when the application exits."""
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
