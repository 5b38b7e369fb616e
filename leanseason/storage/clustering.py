"""Cluster a table on write so that Parquet statistics enable data skipping.

Rows are sorted across all files and written in small row groups (*blocks*). A read that filters on the leading
sort columns skips row groups based on their min/max statistics.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, input_file_name

from leanseason.operators.execution import checkpoint_with_metric
from leanseason.schemas import Clustering
from leanseason.storage.task_files import file_system

# A row group holds about 1% of a table, clamped to these bounds. Smaller row groups would compress poorly.
BLOCKS = 100
LEAST_BLOCK_ROWS, MOST_BLOCK_ROWS = 1_000, 100_000

FILE_ROWS = 2_000_000


def clustered(
    rows: DataFrame, clustering: Clustering
) -> tuple[DataFrame, dict[str, str]]:
    """Range-partition the rows, one partition per file, and return them with the Parquet writer options.

    The ranges are evenly sized, so a country with a third of the rows gets a third of the files.
    """
    rows, row_count = checkpoint_with_metric(rows, count("*"))
    rows_per_group = str(
        min(max(row_count // BLOCKS, LEAST_BLOCK_ROWS), MOST_BLOCK_ROWS)
    )
    options = {"parquet.block.row.count.limit": rows_per_group}
    for name in clustering.lookups:
        options[f"parquet.bloom.filter.enabled#{name}"] = "true"
        options[f"parquet.bloom.filter.expected.ndv#{name}"] = rows_per_group
    return (
        rows.repartitionByRange(row_count // FILE_ROWS + 1, *clustering.order),
        options,
    )


def blocks(table_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read each row group's ``rows``, ``min_<column>`` and ``max_<column>`` from a stored table's Parquet footers."""

    def read_row_group_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
            filesystem, path = file_system(unquote(uri))
            footer = pq.read_metadata(path, filesystem=filesystem)
            row_groups = [
                footer.row_group(index) for index in range(footer.num_row_groups)
            ]
            stats = {"rows": [group.num_rows for group in row_groups]}
            for name in columns:
                column_stats = [
                    group.column(footer.schema.names.index(name)).statistics
                    for group in row_groups
                ]
                stats |= {
                    f"min_{name}": [s.min for s in column_stats],
                    f"max_{name}": [s.max for s in column_stats],
                }
            yield pa.record_batch(stats)

    min_max_ddl = ", ".join(
        f"{stat}_{name} {dict(table_df.dtypes)[name]}"
        for name in columns
        for stat in ("min", "max")
    )
    return (
        table_df.select(input_file_name().alias("file"))
        .distinct()
        .mapInArrow(read_row_group_stats, f"rows bigint, {min_max_ddl}")
    )
