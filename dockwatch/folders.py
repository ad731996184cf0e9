"""Folders on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._location.getName()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._location.suffix(f"/{name}"))

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def size(self) -> int:
        return self._files.getContentSummary(self._location).getLength()

    def glob(self, pattern: str) -> list[str]:
        matches = self._files.globStatus((self / pattern)._location) or []
        return [match.getPath().toString() for match in matches]

    def rename(self, target: Folder) -> None:
        """Move to `target`, which must not exist."""
        moved = not target.exists() and self._files.rename(
            self._location, target._location
        )
        # Race condition: if the target was created after the check, this folder is now inside it.
        if not moved or (target / self.name).exists():
            raise FileExistsError(
                f"another run has written {target.path} meanwhile; run again"
            )

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new hidden staging subfolder, which is deleted on normal exit unless renamed."""
        staging_folder = self / f"_writing-{uuid.uuid4().hex}"
        yield staging_folder
        self._files.delete(staging_folder._location, True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may go without one; it gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="dockwatch-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def get_state_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at `path`, defaulting to a new one on shared storage for a fresh run."""
    return Folder(
        spark, path or f"{get_shared_folder(spark)}/dockwatch-{uuid.uuid4().hex}"
    )
