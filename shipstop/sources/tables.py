"""Readers for the Parquet source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipstop.schemas import TABLE_SCHEMAS
from shipstop.session import apply_defaults
from shipstop.storage import join_path, literal_path


class Tables:
    """The source tables in ``data_dir``, each a file or directory named ``<table>.parquet``.

    Every job starts here, so this class also applies the library's defaults to the session.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = apply_defaults(spark)
        self._folder = literal_path(data_dir)

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        reader = self._spark.read.schema(TABLE_SCHEMAS[table])
        return reader.parquet(join_path(self._folder, f"{table}.parquet"))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        reader = self._spark.readStream.schema(TABLE_SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream only accepts a single file through a glob. A glob can silently match
        # nothing, so do a batch read first to fail fast if the table is missing.
        self.read(table)
        return reader.parquet(join_path(self._folder, f"{{{table}.parquet}}"))

    @property
    def report(self) -> DataFrame:
        """The warehouse's outstanding lines, as raw text."""
        return self.read("open_report")

    @property
    def responses(self) -> DataFrame:
        """The stored responses from the report service."""
        return self.read("report_responses")

    @property
    def orders(self) -> DataFrame:
        """The shop's orders."""
        return self.read("sales_order")

    @property
    def items(self) -> DataFrame:
        """The shop's order items."""
        return self.read("sales_order_item")

    @property
    def order_copy(self) -> DataFrame:
        """The orders in the shop's secondary, local database."""
        return self.read("sales_order_copy")

    @property
    def changes(self) -> DataFrame:
        """The change feed of the order table."""
        return self.read("order_changes")

    @property
    def requests(self) -> DataFrame:
        """The date arguments of each run request."""
        return self.read("run_requests")
