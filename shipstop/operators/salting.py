"""Hot key detection and salting for skewed joins.

Adaptive query execution (AQE) detects skew by compressed size. It misses keys with many duplicate
rows, which compress to almost nothing, and keys whose moderate inputs fan out into a huge output.
Salting uses row counts and handles both cases. It affects only partitioning, never the join result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from shipstop.functions.columns import or_zero, row_hash
from shipstop.operators.sizing import fits_broadcast, estimate_broadcast_size
from shipstop.session import shuffle_partitions
from shipstop.storage import materialize_and_count

_log = logging.getLogger(__name__)

# A key with more input and output rows than this is split into salt buckets of about this size.
# Buckets are hashed to tasks, so a very large key needs several per task to balance the load.
PIECE_ROWS = 10_000
SALT_BUCKETS_PER_TASK = 16

# Sample fraction used to estimate per-key row counts when only one side has duplicate keys.
MEASURED_SHARE = 0.005

_HASH, _PIECES = "_key_hash", "_pieces"


def find_hot_keys(
    table: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame | None:
    """Return the salt bucket count per hot key of ``transform(table)``, or ``None`` if none is hot.

    Intended for joins where the other side has unique keys. ``table`` should be a plain scan. Put
    expensive steps in ``transform``, which runs only on the sampled rows.
    """
    sample = transform(table.sample(MEASURED_SHARE, seed=0))
    counts = sample.groupBy(xxhash64(*keys).alias(_HASH)).count()
    num_buckets = _pieces(table, col("count") / MEASURED_SHARE)
    return _materialize_hot_keys(
        counts.where(num_buckets > 1).select(_HASH, num_buckets.alias(_PIECES))
    )


def find_many_to_many_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return the left and right salt bucket counts for the hot keys of a many-to-many join.

    Keys are counted exactly and sized by their m * n output rows. Each hot key is split into a
    grid of roughly square cells, which minimises row replication.
    """
    sides = [
        side.select(key_hash(left, keys).alias(_HASH), lit(is_left).alias("is_left"))
        for side, is_left in ((left, True), (right, False))
    ]
    m = count_if("is_left").cast("double")
    n = count_if(~col("is_left"))
    num_cells = _pieces(left, m * n + m + n)
    grid_rows = least(
        num_cells, greatest(F.round(sqrt(num_cells * (m + 1) / (n + 1))), lit(1))
    )
    grids = sides[0].union(sides[1]).groupBy(_HASH)
    grids = grids.agg(
        grid_rows.cast("int").alias("rows"),
        ceil(num_cells / grid_rows).alias("columns"),
    )
    if (hot := _materialize_hot_keys(grids.where("rows * columns > 1"))) is None:
        return None, None
    return tuple(
        hot.select(_HASH, col(axis).alias(_PIECES)) for axis in ("rows", "columns")
    )


def add_salt(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None,
    salt_col: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Spread each hot key's ``rows`` over salt buckets and replicate ``other`` to every bucket.

    Returns both sides and the salt columns to join on in addition to ``keys``. The salt is derived
    from a row's position in its partition, so exact duplicates are spread too. Rows are first
    sorted by a content hash, so a retried task assigns the same salts regardless of input order.
    """
    if hot is None:
        return rows, other, []
    is_hot = key_hash(rows, keys) == col(_HASH)
    num_buckets = col(_PIECES).cast("int")
    sort_key = when(num_buckets.isNotNull(), row_hash(rows.columns))
    salt = or_zero(pmod(xxhash64(monotonically_increasing_id()), num_buckets)).cast(
        "int"
    )
    all_salts = explode(sequence(lit(0), or_zero(num_buckets - 1)))
    salted = (
        rows.join(hot, is_hot, "left")
        .sortWithinPartitions(sort_key)
        .withColumn(salt_col, salt)
    )
    replicated = other.join(hot, is_hot, "left").withColumn(salt_col, all_salts)
    return salted.drop(_HASH, _PIECES), replicated.drop(_HASH, _PIECES), [salt_col]


def repartition_salted(
    salted: DataFrame, *keys: str | Column, at_least: int = 1
) -> DataFrame:
    """Repartition to a fixed partition count so that AQE cannot coalesce the salt buckets."""
    return salted.repartition(
        max(shuffle_partitions(salted.sparkSession), at_least), *keys
    )


def key_hash(reference_df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash ``keys`` cast to their types in ``reference_df``, so narrower types hash the same."""
    return xxhash64(
        *[col(key).try_cast(reference_df.schema[key].dataType) for key in keys]
    )


def _pieces(table: DataFrame, rows: Column) -> Column:
    max_buckets = SALT_BUCKETS_PER_TASK * shuffle_partitions(table.sparkSession)
    return ceil(least(rows / PIECE_ROWS, lit(max_buckets)))


def _materialize_hot_keys(hot: DataFrame) -> DataFrame | None:
    materialized, count = materialize_and_count(hot)
    if not count:
        return None
    _log.info("salting %d hot keys", count)
    can_broadcast = fits_broadcast(
        hot.sparkSession, estimate_broadcast_size(count, len(hot.columns))
    )
    return broadcast(materialized) if can_broadcast else materialized
