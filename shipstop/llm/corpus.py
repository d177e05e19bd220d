"""Corpus table loading and Spark utilities shared by the operators."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from contextvars import copy_context
from functools import wraps
from pathlib import Path
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    length,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    when,
    zip_with,
)

from shipstop.functions.columns import is_true, named
from shipstop.operators.sizing import fits_broadcast, compute_table_stats
from shipstop.session import RUNTIME_DEFAULTS, apply_defaults
from shipstop.storage import (
    join_path,
    literal_path,
    materialize,
    new_folder_path,
    scratch_space,
    write_bytes,
)

# Each Arrow batch of text is held both in JVM off-heap memory and in the Python worker.
TEXT_SPARK_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_LIBRARY_DIR = Path(__file__).parent.parent
_LIBRARY_ARCHIVE = "shipstop.zip"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_library_upload_lock = Lock()


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Prepare the session for the operators and read ``<table>.parquet`` from ``folder``."""
    prepare_session(spark)
    return spark.read.parquet(join_path(literal_path(folder), f"{table}.parquet"))


def prepare_session(spark: SparkSession) -> None:
    """Apply default settings and ship the library to executors unless ``--py-files`` already did."""
    sc = apply_defaults(spark, {**RUNTIME_DEFAULTS, **TEXT_SPARK_DEFAULTS}).sparkContext
    with _library_upload_lock:
        is_uploaded = any(path.endswith(_LIBRARY_ARCHIVE) for path in sc.listFiles)
        if _LIBRARY_DIR.is_dir() and not is_uploaded:
            archive_path = join_path(new_folder_path(spark, "code"), _LIBRARY_ARCHIVE)
            write_bytes(spark, archive_path, _zip_library())
            sc.addPyFile(archive_path)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and immediately clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def frees_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate data."""

    @wraps(operator)
    def wrapper(table: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        outer_context = copy_context()
        with scratch_space(table.sparkSession):
            return outer_context.run(stage, operator(table, *args, **kwargs))

    return wrapper


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize a flat table and add a broadcast hint if its measured size is small enough.

    Broadcasting a table of IDs or filter results avoids shuffling the document text. Larger
    tables fall back to a shuffle join, with the same result.
    """
    staged_df = stage(table)
    can_broadcast = fits_broadcast(
        table.sparkSession, compute_table_stats(staged_df, staged_df.columns[0]).size
    )
    return broadcast(staged_df) if can_broadcast else staged_df


def flag_by_ids(documents: DataFrame, ids: DataFrame, flag_col: str) -> DataFrame:
    """Set ``flag_col`` to whether each row's ``doc_id`` is in ``ids``, which may have duplicates.

    The IDs are joined as a bitmap with 64 consecutive IDs per row. This lets up to 64 times as
    many IDs fit in a broadcast, which avoids shuffling the document text.
    """
    word_index = shiftright("doc_id", 6)
    bit_index = pmod("doc_id", lit(64)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    key_col, bits_col = (
        _unused_column_name(documents) + suffix for suffix in ("word", "bits")
    )
    bitmap_df = broadcast_if_small(
        ids.groupBy(word_index.alias(key_col)).agg(bit_or(bit_mask).alias(bits_col))
    )
    joined_df = documents.join(bitmap_df, word_index == col(key_col), "left")
    return joined_df.withColumn(
        flag_col, is_true(bit_get(bits_col, bit_index) == 1)
    ).drop(key_col, bits_col)


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows that ``flag_by_ids`` would flag, with only their original columns."""
    flag_col = _unused_column_name(documents)
    return flag_by_ids(documents, ids, flag_col).where(col(flag_col)).drop(flag_col)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any with the same name."""
    temp_col = _unused_column_name(df)
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: named(temp_col)[field] for field in fields}
    ).drop(temp_col)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span of code points with ``replacement``, merging overlapping spans.

    ``spans`` is an array of structs with ``start`` and an exclusive ``end``. When starts and ends
    are sorted independently, the text from the i-th end to the next start is outside all spans.
    """
    gaps = zip_with(
        array_prepend(sort_array(spans["end"]), 0),
        array_append(sort_array(spans["start"]), length(text)),
        lambda start, end: when(start <= end, text.substr(start + 1, end - start)),
    )
    return when(size(spans) > 0, array_join(gaps, replacement)).otherwise(text)


def _unused_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in _LIBRARY_DIR.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(_LIBRARY_DIR.parent)),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
