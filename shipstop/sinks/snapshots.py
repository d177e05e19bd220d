"""A Parquet table that is overwritten atomically and stays readable during writes."""

from __future__ import annotations

import json
import logging
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from shipstop import storage

_log = logging.getLogger(__name__)

_MARKER = "_committed.json"


class Snapshot(NamedTuple):
    """A table's rows and the metadata committed with them."""

    rows: DataFrame
    notes: dict


class SnapshotTable:
    """A table stored as versioned snapshots, where the latest committed snapshot is current.

    A merge reads one snapshot and writes the next. The commit marker is written after the data, so
    an interrupted run leaves the previous snapshot current. Concurrent writers are not supported.
    Cleanup of snapshots from earlier runs is left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._committed: list[int] = []

    def current(self) -> Snapshot | None:
        """Return the latest committed snapshot, or ``None`` if there is none."""
        for version in sorted(self._numbers(), reverse=True):
            marker = storage.read_json(
                self._spark, storage.join_path(self._path(version), _MARKER)
            )
            if marker:
                return self._open(version, marker)
        return None

    def require(self) -> Snapshot:
        """Return the latest committed snapshot, or raise ``LookupError`` if there is none."""
        if snapshot := self.current():
            return snapshot
        raise LookupError(f"nothing has been saved in {self._folder}")

    def commit(self, df: DataFrame, **metadata: object) -> Snapshot:
        """Write ``df`` as a new snapshot and commit it.

        Each metadata entry is a JSON value or an aggregate column observed during the write.
        Metadata is stored in the commit marker, so it becomes visible atomically with the data.
        """
        version = max(self._numbers(), default=0) + 1
        metrics = [
            value.alias(key)
            for key, value in metadata.items()
            if isinstance(value, Column)
        ]
        observation = Observation()
        observed_df = df.observe(
            observation, count(lit(1)).alias("row_count"), *metrics
        )
        observed_df.write.parquet(self._path(version))
        marker = {
            "schema": df.schema.jsonValue(),
            "notes": {**metadata, **observation.get},
        }
        marker_path = storage.join_path(self._path(version), _MARKER)
        storage.write_text(self._spark, marker_path, json.dumps(marker))
        _log.info(
            "committed %d rows as %s", marker["notes"]["row_count"], self._path(version)
        )
        self._committed.append(version)
        return self._open(version, marker)

    def free_own_superseded(self) -> None:
        """Delete all but the latest of the snapshots committed by this instance."""
        while len(self._committed) > 1:
            storage.delete_folder(self._spark, self._path(self._committed.pop(0)))

    def _open(self, version: int, marker: dict) -> Snapshot:
        reader = self._spark.read.schema(StructType.fromJson(marker["schema"]))
        return Snapshot(
            reader.parquet(storage.literal_path(self._path(version))), marker["notes"]
        )

    def _numbers(self) -> list[int]:
        names = storage.list_names(self._spark, self._folder)
        return [
            int(match[1])
            for name in names
            if (match := re.fullmatch(r"snapshot-(\d+)", name))
        ]

    def _path(self, version: int) -> str:
        return storage.join_path(self._folder, f"snapshot-{version:06d}")
