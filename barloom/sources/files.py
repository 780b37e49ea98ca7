"""Hadoop FileSystem helpers for operations that Spark has no public API for."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession

SEAL = "commit.json"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def make_temporary_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted on application exit."""
    path = f"{parent.rstrip('/')}/barloom-{purpose}-{uuid4().hex}"
    make_folder(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def seal(spark: SparkSession, folder: str, note: dict) -> None:
    """Mark a folder as committed by atomically writing ``note`` as its commit metadata."""
    fs, temp_path = _resolve_hadoop_path(spark, f"{folder}/_{SEAL}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _resolve_hadoop_path(spark, f"{folder}/{SEAL}")[1]):
        raise OSError(f"cannot seal {folder}")


def read_commit_metadata(spark: SparkSession, folder: str) -> dict | None:
    """Return a folder's commit metadata, or None if it is uncommitted."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{SEAL}")
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def has_pending_append(spark: SparkSession, folder: str) -> bool:
    """Return whether an append to the folder is in progress or was interrupted."""
    return exists(spark, f"{folder}/_temporary")


def settle(spark: SparkSession, folder: str) -> None:
    """Commit any pending output of an interrupted append so that readers can see it.

    Hadoop keeps the output of the job's completed tasks hidden and publishes it with the next
    commit to the folder. A retry would duplicate those rows unless an empty job commits them first.
    """
    if has_pending_append(spark, folder):
        empty_df = spark.range(0).selectExpr("id", "id AS part")
        empty_df.write.partitionBy("part").mode("append").parquet(folder)
