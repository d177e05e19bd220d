"""A job's output location: a local directory, a bucket or any other Hadoop URI.

::

    <destination>/<name>.csv/part-*.csv         a published output
    <destination>/summaries/<name>.json         its summary, written last as the commit marker
    <destination>/editions/<edition>/<name>.csv a staged or superseded version of an output
    <destination>/quarantine/<run>/<reason>/    quarantined rows, as Parquet
    <destination>/<table>/                      other tables, as Parquet
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, substring_index, url_decode
from pyspark.sql.types import StructType

from shipstop import schemas, storage
from shipstop.session import run_concurrently
from shipstop.sinks.csv_files import (
    LINE_END,
    to_single_partition,
    write_csv,
    write_header,
)
from shipstop.sources.csv_files import read_csv

_log = logging.getLogger(__name__)


class RunSummary(NamedTuple):
    """A run's output name and row count, for downstream consumers."""

    csv_name: str
    output_length: int

    def to_json(self) -> str:
        """Serialize the summary as a single line of JSON."""
        return json.dumps(self._asdict())


class Destination:
    """Publishes outputs under ``uri``, which defaults to a new directory in shared storage.

    Outputs have one part file per task. With ``single_file``, each output is a single file that is
    easy to open manually, and outputs over the per-file record limit are rejected.
    """

    def __init__(
        self, spark: SparkSession, uri: str | None = None, single_file: bool = False
    ) -> None:
        self._spark = spark
        self._single_file = single_file
        self.uri = str(uri) if uri else storage.new_folder_path(spark, "output")

    def path(self, *names: str) -> str:
        """Validate the path segments and join them to the destination URI."""
        for name in names:
            if name in ("", ".", "..") or "/" in name:
                raise ValueError(f"{name!r} is not a plain file name")
        return storage.join_path(self.uri, *names)

    def section(self, name: str) -> Destination:
        """Return a nested destination for outputs with the same names but a different schema."""
        return Destination(self._spark, self.path(name), self._single_file)

    def publish(self, df: DataFrame, csv_name: str) -> RunSummary:
        """Publish ``df`` as ``csv_name``, replacing only that output.

        The new version is written to a staging directory, swapped in once complete, and committed
        by writing its summary. If a run fails at any point, the summary still resolves to a
        complete output, so the next run needs no recovery step.
        """
        output_df = to_single_partition(df) if self._single_file else df
        return self._publish(partial(write_csv, output_df), csv_name)

    def publish_empty(self, columns: Sequence[str], csv_name: str) -> RunSummary:
        """Publish a header-only output without running a Spark job."""
        return self._publish(partial(write_header, self._spark, columns), csv_name)

    def folder_of(self, csv_name: str) -> str:
        """Return the committed version's path: its archive path if a rerun failed mid-commit."""
        pointer = storage.read_json(self._spark, self._note_file(csv_name))
        if pointer and RunSummary(*pointer["summary"]) == self.summary(csv_name):
            archive_path = self.path("editions", pointer["edition"], csv_name)
            if storage.exists(self._spark, archive_path):
                return archive_path
        return self.path(csv_name)

    def store(self, df: DataFrame, *names: str) -> DataFrame:
        """Write ``df`` as a Parquet table, overwriting any existing one, and read it back."""
        return storage.write_table(df, self.path(*names))

    def quarantine(self, run_name: str, **rows_by_reason: DataFrame) -> list[DataFrame]:
        """Overwrite the run's quarantine table for each reason and read the tables back."""
        writes = [
            partial(self.store, rows, "quarantine", run_name, reason)
            for reason, rows in rows_by_reason.items()
        ]
        return run_concurrently(self._spark, *writes)

    def summary(self, csv_name: str) -> RunSummary | None:
        """Return an output's summary, or ``None`` if the output is missing or uncommitted."""
        return self._load_summary(self._summary_file(csv_name))

    def finished(self) -> list[RunSummary]:
        """Return the summaries of all committed outputs."""
        files = storage.list_names(self._spark, self.path("summaries"))
        summaries = (self._load_summary(self.path("summaries", file)) for file in files)
        return [summary for summary in summaries if summary]

    def read_summaries(self, csv_names: Sequence[str] | None = None) -> DataFrame:
        """Read the summaries of the given outputs (default: all committed) as a DataFrame."""
        files = [self._summary_file(name) for name in self._finished_names(csv_names)]
        reader = self._spark.read.schema(schemas.SUMMARY_SCHEMA)
        return reader.json(
            [storage.literal_path(file) for file in files], mode="FAILFAST"
        )

    def read(
        self,
        schema: StructType | str,
        csv_names: Sequence[str] | None = None,
        *,
        keep_empty_text: bool = False,
    ) -> DataFrame:
        """Read the given outputs (default: all committed) with a leading ``csv_name`` column."""
        paths = [self.folder_of(name) for name in self._finished_names(csv_names)]
        records = read_csv(
            self._spark,
            paths,
            schema,
            line_end=LINE_END,
            keep_empty_text=keep_empty_text,
        )
        dir_name = substring_index(
            substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        # A plus sign is literal in a URI path, so escape it to avoid decoding it as a space.
        csv_name = url_decode(replace(dir_name, lit("+"), lit("%2B")))
        return records.select(csv_name.alias("csv_name"), "*")

    def reopen(self, schema: StructType | str, csv_name: str) -> DataFrame:
        """Read back one committed output exactly as it was passed to ``publish``."""
        return self.read(schema, [csv_name], keep_empty_text=True).drop("csv_name")

    def _publish(self, write_fn: Callable[[str], int], csv_name: str) -> RunSummary:
        """Stage and commit an output. ``write_fn`` writes to a path and returns the row count."""
        output_path = self.path(csv_name)
        staging_dir = self.path("editions", uuid.uuid4().hex)
        staged_path = storage.join_path(staging_dir, csv_name)
        try:
            summary = RunSummary(csv_name, write_fn(staged_path))
            self._set_aside(csv_name)
            storage.rename(self._spark, staged_path, output_path)
        finally:
            storage.delete_folder(self._spark, staging_dir)
        storage.write_text(
            self._spark, self._summary_file(csv_name), summary.to_json() + "\n"
        )
        if storage.exists(self._spark, self._note_file(csv_name)):
            storage.write_text(self._spark, self._note_file(csv_name), "")
        _log.info("published %d records as %s", summary.output_length, output_path)
        return summary

    def _note_file(self, csv_name: str) -> str:
        """Return the path of the pointer file that locates the committed version during a swap."""
        return self.path("editions", f"{csv_name}.json")

    def _set_aside(self, csv_name: str) -> None:
        """Archive any existing output, committed or not, to free its path."""
        output_path = self.path(csv_name)
        version_id = uuid.uuid4().hex
        if not storage.exists(self._spark, output_path):
            return
        if (summary := self.summary(csv_name)) and self.folder_of(
            csv_name
        ) == output_path:
            pointer = json.dumps({"edition": version_id, "summary": summary})
            storage.write_text(self._spark, self._note_file(csv_name), pointer)
        storage.rename(
            self._spark, output_path, self.path("editions", version_id, csv_name)
        )

    def _finished_names(self, csv_names: Sequence[str] | None) -> Sequence[str]:
        if csv_names is None:
            return [summary.csv_name for summary in self.finished()]
        for name in csv_names:
            if not self.summary(name):
                raise LookupError(f"{name!r} is not a finished output of {self.uri}")
        return csv_names

    def _summary_file(self, csv_name: str) -> str:
        return self.path("summaries", csv_name.removesuffix(".csv") + ".json")

    def _load_summary(self, file: str) -> RunSummary | None:
        content = storage.read_json(self._spark, file)
        return (
            RunSummary(content["csv_name"], content["output_length"])
            if content
            else None
        )
