"""Utilities for shared storage accessible to all executors, including small control files."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, when

# Cap rows per file: Spark splits input by file size, and identical rows compress to almost nothing.
ROWS_PER_FILE = 2_000_000

_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be any Hadoop URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def get_shared_folder(spark: SparkSession) -> str:
    """The cluster's working folder, ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shipstop-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return join_path(
        get_shared_folder(spark), "shipstop", f"{label}-{uuid.uuid4().hex}"
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new staging folder in shared storage and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. The folder is deleted when the application or enclosing ``scratch_space`` exits.
    """
    spark = df.sparkSession
    folder = new_folder_path(spark, "stage")
    _scratch_folders.get([]).append(folder)
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(
        *partition_by
    ).parquet(folder)
    file_system, path = _locate(spark, folder)
    file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(literal_path(folder))


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows, or those matching ``condition``, in a single pass."""
    observation = Observation()
    count_expr = lit(1) if condition is None else when(condition, 1)
    materialized = materialize(df.observe(observation, count(count_expr).alias("rows")))
    return materialized, observation.get["rows"]


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the staging folders that ``materialize`` created within the block."""
    created_folders: list[str] = []
    token = _scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in created_folders:
            delete_folder(spark, folder)


def delete_folder(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a folder. Only pass folders created by the current run."""
    file_system, path = _locate(spark, own_folder)
    file_system.cancelDeleteOnExit(path)
    file_system.delete(path, True)


def exists(spark: SparkSession, uri: str) -> bool:
    """Check whether a file or folder exists at ``uri``."""
    file_system, path = _locate(spark, uri)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, path = _locate(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def read_bytes(spark: SparkSession, file: str) -> bytes:
    """Read a small file into memory."""
    file_system, path = _locate(spark, file)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, file: str) -> dict | None:
    """Parse a small JSON control file, returning ``None`` if it is missing, blank or truncated."""
    if not exists(spark, file):
        return None
    try:
        return json.loads(read_bytes(spark, file))
    except json.JSONDecodeError:
        return None


def write_bytes(spark: SparkSession, file: str, content: bytes) -> None:
    """Write a small file."""
    file_system, path = _locate(spark, file)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a small control file."""
    write_bytes(spark, file, text.encode())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not exist, within one file system."""
    file_system, path = _locate(spark, target)
    if file_system.exists(path):
        raise FileExistsError(target)
    file_system.mkdirs(path.getParent())
    if not file_system.rename(_locate(spark, source)[1], path):
        raise OSError(f"cannot move {source} to {target}")


def _locate(spark: SparkSession, uri: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``uri``; PySpark has no wrapper for them."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(uri))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
