"""Paths on the cluster's file system, and scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

_scoped_folders: ContextVar[list["Location"] | None] = ContextVar(
    "scoped_folders", default=None
)


class Location:
    """A path on a Hadoop-compatible file system, which must support atomic renames."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        child = Location(self.spark, f"{self.uri}/{name}")
        child._files = self._files
        return child

    def __repr__(self) -> str:
        return self.uri

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified URI, defaulting to the cluster's scheme and host."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        if not len(statuses):
            return []
        # Fetch all paths as one "{path,path}" string: a Py4J call per entry is slow for large folders.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        parent_uri = paths[0].toString().rpartition("/")[0]
        return sorted(f",{listing[1:-1]}".split(f",{parent_uri}/")[1:])

    def move_to(self, target: "Location") -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def remove(self) -> None:
        """Delete this folder recursively. Use only on folders created by this application."""
        self._files.delete(self._path, True)

    def remember(self, name: str, text: str) -> str:
        """Write ``text`` to the metadata file ``name`` if absent, and return the stored text."""
        metadata_file = self / name
        if metadata_file.exists():
            stream = self._files.open(metadata_file._path)
            try:
                return bytes(stream.readAllBytes()).decode()
            finally:
                stream.close()
        staging_file = self / f"_draft-{generate_unique_name()}"
        stream = self._files.create(staging_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.move_to(metadata_file)
        return text

    @cached_property
    def _path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)


def generate_unique_name() -> str:
    return uuid.uuid4().hex[:16]


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """A new folder under ``spark.checkpoint.dir``.

    It is removed when the enclosing :func:`scratch_scope` ends, or else with the application.
    """
    folder = Location(
        spark,
        f"{_get_scratch_root(spark)}/tickloom-scratch-{purpose}-{generate_unique_name()}",
    )
    folder.make_folder()
    scope = _scoped_folders.get()
    if scope is None:
        folder._files.deleteOnExit(folder._path)
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in a streaming job."""
    folders: list[Location] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and reload it, truncating its lineage.

    Unlike ``checkpoint()``, this gives downstream queries column pruning and accurate size
    statistics for join planning.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, "rows"))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch folders."""
    folder = create_scratch_folder(spark, "result")
    with scratch_scope():
        return _write_and_reload(build(), folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a DataFrame for multiple writes. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, folder: Location) -> DataFrame:
    uri = (folder / "data").uri
    rows.write.parquet(uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(uri)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()
