"""Helpers for small metadata files on any Hadoop-compatible file system. They never delete files."""

import json
import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI."""
    filesystem, path = _resolve_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = _resolve_path(spark, location)
    return filesystem.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    filesystem, path = _resolve_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def move_file(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file to ``destination``, which must not already exist."""
    filesystem, path = _resolve_path(spark, destination)
    filesystem.mkdirs(path.getParent())
    if filesystem.exists(path) or not filesystem.rename(
        _resolve_path(spark, source)[1], path
    ):
        raise FileExistsError(f"{destination} was written by another run")


class Journal:
    """An append-only commit log of immutable, versioned JSON records, each written atomically.

    Spark writes tables one at a time. Writing them to new directories and then referencing those
    in a single record makes a multi-table commit atomic for readers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, version: int) -> str:
        return f"{self.folder}/{version:06d}.json"

    def numbers(self) -> list[int]:
        filenames = list_names(self.spark, self.folder)
        return sorted(
            int(name.removesuffix(".json"))
            for name in filenames
            if name.endswith(".json")
        )

    def read(self, version: int) -> dict:
        filesystem, path = _resolve_path(self.spark, self.path(version))
        stream = filesystem.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its record, or ``(0, {})`` if the journal is empty."""
        versions = self.numbers()
        return (versions[-1], self.read(versions[-1])) if versions else (0, {})

    def write(self, version: int, record: dict) -> None:
        """Commit a record, failing if another run has already committed ``version``."""
        temp_path = f"{self.folder}/.draft-{uuid.uuid4().hex}"
        filesystem, path = _resolve_path(self.spark, temp_path)
        stream = filesystem.create(path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        move_file(self.spark, temp_path, self.path(version))
