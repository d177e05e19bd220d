"""Read a paginated report from a service, fetching the pages on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.types import StringType, StructField, StructType

PageFetcher = Callable[..., str]


def fetch_pages(
    pulls: DataFrame,
    fetch: PageFetcher,
    request_params: Mapping[str, object],
    max_connections: int | None = None,
) -> DataFrame:
    """Fetch pages 1 to ``page_count`` for every row of ``pulls``.

    The other columns of ``pulls``, such as a site ID, form the key of each pull. ``fetch`` receives
    the key columns, ``page_num`` and ``request_params`` as keyword arguments and returns the page
    as CSV text. The read fails if it raises or returns a non-string value. It must be idempotent
    because Spark may retry a task. At most ``max_connections`` calls run concurrently, by default
    one per core.

    The result has one row per page: the key columns, ``page_num`` and ``detail``.
    """
    key_columns = [name for name in pulls.columns if name != "page_count"]
    page_numbers = sequence(lit(1), col("page_count").cast("int"))
    num_partitions = (
        max_connections or pulls.sparkSession.sparkContext.defaultParallelism
    )
    pages = (
        pulls.where(col("page_count") > 0)
        .select(*key_columns, explode(page_numbers).alias("page_num"))
        .repartition(num_partitions, *key_columns, "page_num")
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Yield one page at a time so a task never holds more than one payload in memory.
        for batch in batches:
            for row_index, page in enumerate(batch.to_pylist()):
                detail = fetch(**request_params, **page)
                if not isinstance(detail, str):
                    raise LookupError(f"no text was returned for page {page}")
                yield batch.slice(row_index, 1).append_column(
                    "detail", pa.array([detail])
                )

    schema = StructType([*pages.schema, StructField("detail", StringType())])
    return pages.mapInArrow(fetch_partition, schema)
