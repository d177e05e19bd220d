"""Incremental Parquet tables for streams and repeated merges, partitioned by batch.

A batch writes only its own rows, regardless of table size, and is committed by writing a marker.
Replays are idempotent: an uncommitted batch is overwritten and a committed one writes nothing.
Each table supports a single writer, with batch IDs starting at 0.

A table can be bucketed by an ID column. Passing ``touching`` to a read then prunes the scan to
those rows' buckets, regardless of how far apart their IDs are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from shipstop import storage
from shipstop.operators.joins import anti_join, lookup, union_by_name

# Compaction interval, in batches. Merging small files keeps reads cheap.
COMPACT_EVERY = 50

# IDs increase over time, so bucketing by ranges of this size keeps each batch in few buckets.
IDS_PER_RUN = 2**14
BUCKETS = 4096

_BATCH = "batch"
_BUCKET = "bucket"
_ENTRY = "entry"


class _BatchStore:
    """Stores each batch in its own partition directory and tracks it with a commit marker."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, bucket_by: str | None
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._bucket = None
        if bucket_by:
            self._bucket = expr(
                f"int(pmod(nvl({bucket_by}, 0) DIV {IDS_PER_RUN}, {BUCKETS}))"
            )

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch exactly once and return the stored rows."""
        marker_path = storage.join_path(self._folder, "_finished", str(batch_id))
        rows = rows.select(StructType.fromDDL(self._schema).names)
        if storage.exists(self._spark, marker_path):
            # A stateful query only commits its state if the batch is evaluated, even on replay.
            rows.write.format("noop").mode("append").save()
        else:
            writer = rows.write
            if self._bucket is not None:
                bucketed_df = rows.withColumn(_BUCKET, self._bucket).hint(
                    "rebalance", _BUCKET
                )
                writer = bucketed_df.write.partitionBy(_BUCKET)
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
            writer.parquet(self._path(batch_id))
            storage.write_text(self._spark, marker_path, "")
        return self.read([batch_id]).drop(_BATCH)

    def finished(self, before: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, optionally only those below ``before``."""
        markers = storage.list_names(
            self._spark, storage.join_path(self._folder, "_finished")
        )
        return sorted(
            batch for batch in map(int, markers) if before is None or batch < before
        )

    def read(
        self, batch_ids: Sequence[int], buckets: set[str] | None = None
    ) -> DataFrame:
        """Read the given batches with a ``batch`` column, optionally pruned to ``buckets``."""
        folders = [self._path(batch_id) for batch_id in batch_ids]
        if buckets is not None:
            folders = [
                path
                for folder in folders
                for path in self._bucket_paths(folder, buckets)
            ]
        reader = self._spark.read.schema(f"{self._schema}, {_BATCH} bigint")
        if folders:
            reader = reader.option("basePath", self._folder)
        return reader.parquet(*map(storage.literal_path, folders)).drop(_BUCKET)

    def buckets_of(self, rows: DataFrame | None) -> set[str] | None:
        """Return the bucket directory names for ``rows``; ``None`` means all buckets."""
        if rows is None or self._bucket is None:
            return None
        return {
            f"{_BUCKET}={bucket}"
            for (bucket,) in rows.select(self._bucket).distinct().collect()
        }

    def _bucket_paths(self, folder: str, buckets: set[str]) -> list[str]:
        names = storage.list_names(self._spark, folder)
        if any(name.endswith(".parquet") for name in names):
            raise ValueError(
                f"{folder} was written without buckets; rebuild in a new destination"
            )
        return [storage.join_path(folder, name) for name in names if name in buckets]

    def _path(self, batch_id: int) -> str:
        return storage.join_path(self._folder, f"{_BATCH}={batch_id}")


class AppendTable:
    """An append-only table with tiered compaction.

    Every ``COMPACT_EVERY`` batches are compacted into one batch in the next tier, so a row is
    rewritten once per tier and a read scans fewer than ``COMPACT_EVERY`` batches per tier.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        bucket_by: str | None = None,
    ) -> None:
        self._batches = _BatchStore(spark, folder, schema, bucket_by)
        self._next_tier = partial(
            AppendTable, spark, f"{folder}_merged", schema, bucket_by
        )
        self.columns = StructType.fromDDL(schema).names

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch exactly once and return the stored rows."""
        stored_df = self._batches.write(rows, batch_id)
        group, offset = divmod(batch_id, COMPACT_EVERY)
        if offset == COMPACT_EVERY - 1:
            batch_ids = [
                batch
                for batch in self._batches.finished()
                if batch // COMPACT_EVERY == group
            ]
            self._next_tier().append(self._batches.read(batch_ids), group)
        return stored_df

    def read(
        self, before: int | None = None, touching: DataFrame | None = None
    ) -> DataFrame:
        """Read all committed batches, optionally only those with an ID below ``before``."""
        return self._read(
            before, self._batches.buckets_of(None if before == 0 else touching)
        )

    def _read(self, before: int | None, buckets: set[str] | None) -> DataFrame:
        tier = self._next_tier()
        before_group = before and before // COMPACT_EVERY
        compacted = set(tier._batches.finished(before_group))
        committed = self._batches.finished(before)
        uncompacted = [
            batch for batch in committed if batch // COMPACT_EVERY not in compacted
        ]
        rows = self._batches.read(uncompacted, buckets).drop(_BATCH)
        return (
            union_by_name([tier._read(before_group, buckets), rows])
            if compacted
            else rows
        )


class KeyedTable:
    """A merge-on-read table in which a batch replaces all existing rows for the keys it writes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        bucket_by: str | None = None,
    ) -> None:
        self._log = _BatchStore(spark, folder, f"{schema}, {_ENTRY} string", bucket_by)
        self._key = list(key)

    def next_batch(self) -> int:
        """Return the next batch ID, for writers that do not track their own."""
        return max(self._log.finished(), default=-1) + 1

    def upsert(
        self, rows: DataFrame, batch_id: int, clear: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows`` by key and delete any keys in ``clear`` that are not in ``rows``.

        Returns ``rows`` as stored.
        """
        entries = rows.withColumn(_ENTRY, lit("written"))
        if clear is not None:
            entries = union_by_name(
                [entries, clear.select(*self._key, lit("cleared").alias(_ENTRY))]
            )
        if batch_id and batch_id % COMPACT_EVERY == 0:
            entries = storage.materialize(entries)
            unchanged_df = anti_join(self.read(before=batch_id), entries, self._key)
            entries = union_by_name(
                [entries, unchanged_df.withColumn(_ENTRY, lit("carried"))]
            )
        return (
            self._log.write(entries, batch_id)
            .where(col(_ENTRY) == "written")
            .drop(_ENTRY)
        )

    def read(
        self, before: int | None = None, touching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or the state just ``before`` the given batch."""
        committed = self._log.finished(before)
        snapshot_id = max(
            (batch for batch in committed if batch % COMPACT_EVERY == 0), default=0
        )
        batch_ids = [batch for batch in committed if batch >= snapshot_id]
        buckets = self._log.buckets_of(touching if batch_ids else None)
        entries = self._log.read(batch_ids, buckets)
        if len(batch_ids) > 1:
            # Only delta batches can supersede rows, and they are smaller than the base snapshot.
            deltas = self._log.read(batch_ids[1:], buckets).groupBy(self._key)
            entries = lookup(
                entries, deltas.agg(F.max(_BATCH).alias("_latest")), self._key
            )
            entries = entries.where(col(_BATCH) == coalesce("_latest", _BATCH))
        return entries.where(col(_ENTRY) != "cleared").drop(_BATCH, _ENTRY, "_latest")
