"""Hadoop file system operations, staging folders and shared storage for intermediate results."""

import os
import re
from fnmatch import fnmatchcase
from functools import cached_property
from pathlib import Path
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from rollcall.errors import OutputExistsError

_HIDDEN_PREFIXES = ("_", ".")


def list_visible_names(folder: str) -> list[str]:
    """Return the sorted entry names in a mounted folder, skipping hidden ones as Spark does."""
    return sorted(
        name for name in os.listdir(folder) if not name.startswith(_HIDDEN_PREFIXES)
    )


class Storage:
    """File system operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._new_path = self._hadoop("fs.Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")

    def _open(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    @cached_property
    def _mounted_by_default(self) -> bool:
        return self._absolute("/").startswith("file:")

    def mounted(self, path: str) -> str | None:
        """Convert an absolute path to a local OS path, or return None if it requires Hadoop."""
        match = re.fullmatch(r"(file:(?://)?)?(/[^/].*)", path)
        return match[2] if match and (match[1] or self._mounted_by_default) else None

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def refuse_existing(self, path: str) -> None:
        if self.exists(path):
            raise OutputExistsError(path)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, skipping hidden ones as Spark does."""
        fs, hadoop_path = self._open(folder)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else None
        names = (path.rpartition("/")[2] for path in self._paths(statuses))
        return [name for name in names if not name.startswith(_HIDDEN_PREFIXES)]

    def holds(self, folder: str, pattern: str = "*") -> bool:
        """Return whether ``folder`` contains a visible entry matching ``pattern``."""
        return any(fnmatchcase(name, pattern) for name in self.names_in(folder))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern."""
        fs, hadoop_path = self._open(pattern)
        return self._paths(fs.globStatus(hadoop_path))

    def _paths(self, statuses: JavaObject | None) -> list[str]:
        """Fetch all paths of a listing from the JVM in a single call."""
        if not statuses:
            return []
        paths = self._hadoop("fs.FileUtil").stat2Paths(statuses)
        return sorted(
            self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
        )

    def make_folder(self, path: str) -> None:
        if local_path := self.mounted(path):
            os.makedirs(local_path, exist_ok=True)
            return
        fs, hadoop_path = self._open(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"could not create {path}")

    def rename(self, source: str, target: str) -> None:
        """Rename a folder, atomically if the store supports it. The target must not exist."""
        if (local_source := self.mounted(source)) and (
            local_target := self.mounted(target)
        ):
            if os.path.exists(local_target):
                raise OutputExistsError(target)
            os.makedirs(os.path.dirname(local_target), exist_ok=True)
            os.rename(local_source, local_target)
            return
        fs, destination = self._open(target)
        if fs.exists(destination):
            raise OutputExistsError(target)
        if not fs.rename(self._new_path(source), destination):
            raise OSError(f"could not rename {source} to {target}")

    def is_covered_by(self, path: str, pattern: str) -> bool:
        """Return whether reading the glob ``pattern`` would include ``path`` once it exists."""
        path_parts, pattern_parts = (
            self._absolute(name).split("/") for name in (path, pattern)
        )
        prefix = "/".join(path_parts[: len(pattern_parts)])
        return self._hadoop("fs.GlobPattern")("/".join(pattern_parts)).matches(prefix)

    def _absolute(self, path: str) -> str:
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()


class StagingFolder:
    """A staging folder that is hidden from readers until it is published.

    This class names and creates its own folder and is the only code in the library that deletes
    data, so data from a caller or an earlier run is never removed.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self._storage = Storage(spark)
        self._parent = parent
        self.name = uuid4().hex
        self.path = f"{parent}/_drafts/{self.name}"
        self._storage.make_folder(self.path)

    def publish(self, name: str) -> None:
        """Rename the folder to ``<parent>/<name>``, making it visible to readers."""
        target = f"{self._parent}/{name}"
        self._storage.rename(self.path, target)
        self.path = target

    def discard(self, subfolder: str = "") -> None:
        """Recursively delete the folder, or only ``subfolder`` if given."""
        fs, hadoop_path = self._storage._open(f"{self.path}/{subfolder}")
        fs.delete(hadoop_path, True)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh path below ``spark.checkpoint.dir``, which every executor can reach.

    Paths are grouped by application, so that they can be expired once it has ended. Only a session
    that runs in one process may leave the setting out; Spark's own scratch folder then serves.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = Path(SparkFiles.getRootDirectory()).as_uri()
    return f"{root.rstrip('/')}/rollcall-{sc.applicationId}/{prefix}-{uuid4().hex}"


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    Storage(df.sparkSession).refuse_existing(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` in the shared work folder so the result survives executor loss."""
    return write_new(df, new_work_folder(df.sparkSession, prefix))
