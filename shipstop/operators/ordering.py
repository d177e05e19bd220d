"""Row numbers and running aggregates that never send a whole table or hot group to one task.

The rows are range-partitioned into *slices* and materialized, which keeps slice assignments stable.
Each slice is then processed independently, and a small table with one or two rows per slice
supplies the partial aggregates carried over from the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from shipstop.functions.columns import named, or_zero
from shipstop.operators.salting import MEASURED_SHARE
from shipstop.session import shuffle_partitions
from shipstop.storage import materialize

# Groups with at most this many rows are never worth splitting.
SMALL_GROUP_ROWS = 10_000

_SLICE = "_slice"
_PLACE = "_place"
_ORIGIN = "_origin"
_PIECE = "_piece"


class SortKey(NamedTuple):
    """A sort column and direction. Nulls sort first when ascending and last when descending."""

    name: str
    descending: bool = False

    def column(self) -> Column:
        """Return the key as a Spark sort expression."""
        return named(self.name).desc() if self.descending else named(self.name).asc()

    def flipped(self) -> SortKey:
        """Return the key with its sort direction reversed."""
        return SortKey(self.name, not self.descending)


Order = Sequence[str | SortKey]


def desc(name: str) -> SortKey:
    """Return a descending sort key for ``name``. Plain column names sort ascending."""
    return SortKey(name, descending=True)


def to_sort_keys(order_by: Order) -> list[SortKey]:
    """Convert the plain column names in ``order_by`` to ascending sort keys."""
    return [SortKey(key) if isinstance(key, str) else key for key in order_by]


def total_order(df: DataFrame, order_by: Order) -> list[SortKey]:
    """Append all other columns to ``order_by`` as tiebreakers, so only identical rows can tie."""
    keys = to_sort_keys(order_by)
    key_names = {key.name for key in keys}
    return keys + [SortKey(name) for name in df.columns if name not in key_names]


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, start: int = 0
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers from ``start``, in ``order_by`` order."""
    keys = total_order(df, order_by)
    # The lower 33 bits of the generated ID are the row index within the partition.
    row_index = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    sorted_df = _range_partition(df, keys).sortWithinPartitions(
        *[key.column() for key in keys]
    )
    sliced = materialize(
        sorted_df.withColumns({_SLICE: spark_partition_id(), _PLACE: row_index})
    )

    # Safe to collect: one row per slice, and there are no more slices than shuffle partitions.
    sizes = dict(sliced.groupBy(_SLICE).count().collect())
    slice_ids = range(max(sizes, default=0))
    offsets = lit(list(accumulate((sizes.get(i, 0) for i in slice_ids), initial=start)))
    row_number = get(offsets, _SLICE) + col(_PLACE)
    return sliced.select(row_number.alias(output_col), *map(named, df.columns))


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding rows, following rows or all rows of a group.

    ``combine`` merges the slice-local aggregate with the same aggregate computed across slices.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    rows: Literal["before", "after", "all"] = "before"

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[SortKey]
    ) -> Column:
        """Apply the aggregate to ``value`` as a window function."""
        # Spark recomputes a following frame per row, so use a preceding frame in reverse order.
        keys = [key.flipped() if self.rows == "after" else key for key in order_by]
        window = Window.partitionBy(*partition_by).orderBy(
            *[key.column() for key in keys]
        )
        frame_end = Window.unboundedFollowing if self.rows == "all" else -1
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def sum_preceding(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows, returning 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda local, carry: or_zero(local) + or_zero(carry)
    )


def sum_over_group(value: Column) -> RunningAggregate:
    """Sum ``value`` over the whole group, returning 0 if all values are null."""
    return RunningAggregate(
        value, F.sum, lambda local, carry: coalesce(carry, local, lit(0)), "all"
    )


def max_preceding(value: Column) -> RunningAggregate:
    """Take the max over the preceding rows. Acts as ``lag`` on a struct led by the sort keys."""
    return RunningAggregate(value, F.max, greatest)


def min_following(value: Column) -> RunningAggregate:
    """Take the min over the following rows."""
    return RunningAggregate(value, F.min, least, "after")


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """A skew-tolerant window over grouped, ordered rows.

    Create one with ``build_ordered_groups``. The order of tied rows is nondeterministic. Null
    keys form a group like any other value.
    """

    _whole_groups: DataFrame
    _group: list[str]
    _order: list[SortKey]
    _slices: DataFrame | None = None

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self._slices is None:
            return self._whole_groups
        return self._whole_groups.unionByName(self._slices.drop(_SLICE))

    def where(self, condition: Column) -> OrderedGroups:
        """Filter by ``condition``. Subsequent running aggregates see only the matching rows."""
        slices = None if self._slices is None else self._slices.where(condition)
        return replace(
            self, _whole_groups=self._whole_groups.where(condition), _slices=slices
        )

    def with_running(self, **aggs: RunningAggregate) -> OrderedGroups:
        """Add one column for each running aggregate."""
        whole_groups = self._whole_groups.withColumns(
            {
                name: agg.combine(
                    agg.over(agg.value, self._group, self._order), lit(None)
                )
                for name, agg in aggs.items()
            }
        )
        slices = (
            None if self._slices is None else self._across_slices(self._slices, aggs)
        )
        return replace(self, _whole_groups=whole_groups, _slices=slices)

    def _across_slices(
        self, slices: DataFrame, aggs: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Aggregate each slice of a hot group locally, then merge in the other slices' results."""
        slice_cols = [*self._group, _SLICE]
        join_key = struct(*self._group, _SLICE)
        partials = slices.groupBy(slice_cols).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()]
        )
        carry_cols = {name: f"_carried_{name}" for name in aggs}
        carry_df = partials.select(
            join_key.alias(_PIECE),
            *[
                agg.over(col(name), self._group, [SortKey(_SLICE)]).alias(
                    carry_cols[name]
                )
                for name, agg in aggs.items()
            ],
        )
        local = {
            name: agg.over(agg.value, slice_cols, self._order)
            for name, agg in aggs.items()
        }
        combined = {
            name: agg.combine(col(name), col(carry_cols[name]))
            for name, agg in aggs.items()
        }
        # Safe to broadcast: the row count is less than twice the number of shuffle partitions.
        joined = slices.withColumns(local).join(
            broadcast(carry_df), join_key == col(_PIECE)
        )
        return joined.withColumns(combined).drop(_PIECE, *carry_cols.values())


def build_ordered_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> OrderedGroups:
    """Prepare ``df`` for running aggregates by ``group_cols``. ``df`` is read more than once.

    Groups larger than an average shuffle partition are split into slices. All other groups use
    regular window functions.
    """
    group_cols = list(group_cols)
    order_by = to_sort_keys(order_by)
    is_hot = _in_hot_group(df, group_cols)
    if is_hot is None:
        return OrderedGroups(df, group_cols, order_by)
    partitioned = _range_partition(
        df.where(is_hot), to_sort_keys(group_cols) + order_by
    )
    slices = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
    return OrderedGroups(df.where(~is_hot), group_cols, order_by, slices)


def number_rows_by_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Append ``output_col`` with 1-based row numbers within each group, in ``order_by`` order."""
    numbered = build_ordered_groups(df, group_cols, order_by).with_running(
        **{output_col: sum_preceding(lit(1))}
    )
    return numbered.rows().withColumn(output_col, col(output_col) + 1)


def _in_hot_group(df: DataFrame, group_cols: Sequence[str]) -> Column | None:
    """Return a predicate for rows in hot groups, or ``None`` if sampling finds no hot groups."""
    num_partitions = shuffle_partitions(df.sparkSession)
    group_hash = xxhash64(*group_cols)
    sample = df.sample(MEASURED_SHARE, seed=0).select(group_hash.alias("hash"))
    large_groups = (
        sample.rollup("hash")
        .count()
        .where(f"count > {SMALL_GROUP_ROWS * MEASURED_SHARE}")
    )
    # The rollup total has a null hash. Fewer than num_partitions groups can exceed the average
    # partition size, so taking that many rows is enough.
    sizes = dict(large_groups.orderBy(F.desc("count"), "hash").take(num_partitions))
    total = sizes.pop(None, 0)
    hot_hashes = [key for key, count in sizes.items() if count > total / num_partitions]
    return group_hash.isin(hot_hashes) if hot_hashes else None


def _range_partition(df: DataFrame, order_by: Sequence[SortKey]) -> DataFrame:
    """Range-partition ``df`` on ``order_by``."""
    keys = [key.column() for key in order_by]
    # Including the source partition ID lets a long run of ties span many partitions. The partition
    # count is fixed, otherwise AQE would coalesce partitions of highly compressible duplicates.
    return (
        df.withColumn(_ORIGIN, spark_partition_id())
        .repartitionByRange(shuffle_partitions(df.sparkSession), *keys, _ORIGIN)
        .drop(_ORIGIN)
    )
