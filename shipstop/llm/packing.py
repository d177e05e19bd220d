"""Bin-pack document pieces into training sequences using exact fits first, then best fit.

Pieces of equal length are interchangeable, so one plan for the whole corpus is built from the
length histogram. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from shipstop.llm.corpus import stage
from shipstop.llm.packing_plan import PackingPattern, plan_sequences
from shipstop.session import shuffle_partitions

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece (``doc_id``, ``piece``, ``length``).

    Each sequence holds at most ``capacity`` tokens, with its pieces contiguous from offset 0.
    Existing columns with those two names are replaced; all others are passed through. Duplicate
    rows get separate positions, pieces with null or zero length are left unassigned, and oversized
    pieces raise an error. Pieces of equal length are ranked by a hash of their ids, so the
    assignment is deterministic.
    """
    spark = pieces.sparkSession
    # Lengths can be heavily skewed, so salt the ranking with one bucket per shuffle partition.
    salt = pmod(xxhash64("doc_id", "piece"), lit(shuffle_partitions(spark)))
    unassigned = pieces.drop("sequence_id", "offset")
    salted = stage(
        unassigned.select(struct("*").alias("row"), "length", salt.alias("part"))
    )
    bucket_counts = stage(
        salted.where(col("length") > 0).groupBy("length", "part").count()
    )
    histogram = dict(
        bucket_counts.groupBy("length")
        .agg(F.sum("count"))
        .limit(capacity + 1)
        .collect()
    )
    slots = spark.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity))
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    rank_offsets = bucket_counts.select(
        "length", "part", (running_count - col("count")).alias("before")
    )
    bucket_window = Window.partitionBy("length", "part").orderBy(
        "row.doc_id", "row.piece"
    )
    # The ranking window partitions by the join keys, so the join and window share one shuffle.
    ranked = salted.join(
        rank_offsets.hint("shuffle_hash"), ["length", "part"], "left"
    ).withColumn("rank", col("before") + row_number().over(bucket_window) - 1)
    in_slot = expr("length = slot_length AND rank >= first_rank AND rank < end_rank")
    return ranked.join(broadcast(slots), in_slot, "left").select(
        "row.*",
        expr("first_sequence + (rank - first_rank) DIV each").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per (pattern, length) with its rank range and piece count per sequence."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * num_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += num_sequences
    schema = pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    return pa.Table.from_pylist(
        [dict(zip(_SLOT_COLUMNS, slot)) for slot in slots], schema
    )
