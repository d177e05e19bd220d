"""Skew-aware joins that split hot keys across tasks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
)

from shipstop.functions.columns import is_true
from shipstop.operators.salting import (
    add_salt,
    find_hot_keys,
    find_many_to_many_hot_keys,
    repartition_salted,
)
from shipstop.operators.sizing import (
    fits_broadcast,
    is_auto_broadcastable,
    compute_table_stats,
    repartition_by_row_count,
    estimate_broadcast_size,
    num_partitions_for_rows,
)

_LOOKUP_KEY = "_lookup_key"
_WORD_BITS = 64


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting both sides for keys with a large output.

    Both sides are read twice, first for their keys only. Materialize any expensive input.
    """
    left = left.dropna(subset=list(keys))
    right = right.dropna(subset=list(keys))
    return _grid_join(left, right, keys, *find_many_to_many_hot_keys(left, right, keys))


class ChildJoin:
    """Joins a subset of parent rows, such as orders, to a much larger child table.

    Parent statistics are computed first, and the child scan is pruned to the parents' key range.
    Keys increase over time, so selecting a recent week skips most of the table. The join strategy
    then depends on what is small enough to broadcast:

    1. Broadcast the parents, which avoids shuffling the children.
    2. Broadcast a bitmap of the parent keys, and shuffle only the matching children.
    3. Shuffle both sides.

    Hot parent keys are salted before a shuffle. The partition count scales with the child row
    count, which keeps tasks small for the join and for any per-order aggregation.
    """

    def __init__(self, parents: DataFrame, children: DataFrame, key: str) -> None:
        self._is_broadcast = is_auto_broadcastable(parents)
        if not self._is_broadcast:
            spark = parents.sparkSession
            stats = compute_table_stats(parents, key)
            children = children.where(col(key).between(stats.least, stats.greatest))
            bitmap_size = estimate_broadcast_size(
                stats.width // _WORD_BITS + 2, fields=2
            )
            if fits_broadcast(spark, stats.size):
                self._is_broadcast = True
            elif stats.rows < stats.width / 2 and fits_broadcast(spark, bitmap_size):
                children = _bitmap_semi_join(parents, children, key)
        self._parents = parents
        self._children = children
        self._keys = [key]

    def inner(self) -> DataFrame:
        """Return each matching child row with its parent's columns."""
        if self._is_broadcast:
            return broadcast(self._parents).join(self._children, self._keys)
        parents = self._parents.dropna(subset=self._keys)
        children = self._children.dropna(subset=self._keys)
        hot_keys = find_hot_keys(children, self._keys)
        return _grid_join(
            parents, children, self._keys, None, hot_keys, children.count()
        )

    def left(self) -> DataFrame:
        """Return the result of ``inner`` plus the parents that have no children.

        An outer join would return the same rows, but its right side cannot be split or salted,
        and its left side cannot be broadcast.
        """
        matched = self.inner()
        children = matched if self._is_broadcast else self._children
        return union_by_name([matched, anti_join(self._parents, children, self._keys)])


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that is unique on ``keys``. Null keys never match.

    Adaptive query execution (AQE) can split a hot key only if the join itself shuffles both sides.
    A table that was just grouped by ``keys`` would skip that shuffle, sending all rows for the key
    to a single task. Packing the join keys into a struct forces the shuffle. Spark still
    broadcasts the table if it turns out to be small.

    Pass the hot keys as ``hot`` if ``rows`` may contain many exact duplicates.
    """
    value_cols = [name for name in table.columns if name not in keys]
    if how in ("inner", "left_semi"):
        rows = rows.dropna(subset=list(keys))
    rows, table, salt_cols = add_salt(
        rows, table.dropna(subset=list(keys)), keys, hot, "_piece"
    )
    join_key = struct(*keys, *salt_cols)
    table = table.select(join_key.alias(_LOOKUP_KEY), *value_cols)
    rows = repartition_salted(rows, join_key) if salt_cols else rows
    return rows.join(table, join_key == col(_LOOKUP_KEY), how).drop(
        _LOOKUP_KEY, *salt_cols
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key is in ``other``. Either side may have duplicate keys."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key is not in ``other``. Either side may have duplicate keys."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def flag_matches(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key is in ``other``, without fan-out."""
    other_keys = other.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup(rows, other_keys, keys, hot=hot).withColumn(
        flag_col, is_true(col(flag_col))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null.

    Unioning two inputs and grouping by key replaces a full outer join of their aggregates. It
    takes a single shuffle and benefits from map-side partial aggregation.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Like ``union_by_name``, but prepend ``label_col`` with each DataFrame's label."""
    return union_by_name(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def _grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_hot_keys: DataFrame | None,
    right_hot_keys: DataFrame | None,
    rows: int = 0,
) -> DataFrame:
    left, right, left_salt = add_salt(left, right, keys, left_hot_keys, "_row")
    right, left, right_salt = add_salt(right, left, keys, right_hot_keys, "_column")
    join_keys = [*keys, *left_salt, *right_salt]
    if left_salt or right_salt:
        left, right = (
            repartition_salted(side, *join_keys, at_least=num_partitions_for_rows(rows))
            for side in (left, right)
        )
    else:
        left, right = (
            repartition_by_row_count(side, rows, *join_keys) for side in (left, right)
        )
    return left.join(right, join_keys).drop(*left_salt, *right_salt)


def _bitmap_semi_join(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Semi-join ``children`` to ``parents`` using an exact bitmap with one bit per integer key."""
    bit_index = pmod(key, lit(_WORD_BITS)).cast("int")
    word_index = shiftright(key, _WORD_BITS.bit_length() - 1)
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = parents.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_get("_bits", bit_index) == 1)
    return children.join(broadcast(bitmap), is_set, "left_semi")
