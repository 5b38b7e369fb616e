"""Load saved price CSV files of any size line by line, quarantining rejected lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from leanseason.operators.execution import (
    cached,
    checkpoint_with_metric,
    run_concurrently,
)
from leanseason.operators.keyed import require_unique
from leanseason.schemas import PERIOD, PRICE, PRICE_FILES, Field, Table
from leanseason.sources.csv_splits import SPLIT_BYTES, read_records
from leanseason.sources.landing import list_saved_files
from leanseason.sources.price_files import validate_price_lines
from leanseason.storage.files import Folder
from leanseason.storage.store import Snapshot, Store, Transaction
from leanseason.storage.writes import filter_new_rows

log = logging.getLogger(__name__)

_FILE_ID = Field("file_id", "bigint")
_LINE_ORIGIN_FIELDS = (
    _FILE_ID,
    Field("position", "bigint"),
    Field("country_code", "string"),
)
_NAME_FIELDS = tuple(
    Field(name, "string") for name in ("commodity", "market_name", "unit", "currency")
)
_KEY = ("file_id", "position")

ACCEPTED_LINES = Table(
    "csv_price_lines",
    (*_LINE_ORIGIN_FIELDS, PERIOD, *_NAME_FIELDS, Field("price_local", PRICE)),
    _KEY,
)
REJECTED_LINES = Table(
    "rejected_csv_lines",
    (
        *_LINE_ORIGIN_FIELDS,
        Field("reason", "string"),
        Field("raw_text", "string", nullable=True),
    ),
    _KEY,
)
LOADED_FILES = Table(
    "loaded_csv_files",
    (_FILE_ID, Field("path", "string"), Field("size_bytes", "bigint")),
    key=("file_id",),
)


def load_csv_folder(store: Store, folder: str, split_bytes: int = SPLIT_BYTES) -> int:
    """Load all new files in a single commit and return the number of files loaded.

    Each task reads about ``split_bytes`` of input and writes its lines in their original order, without a shuffle.
    """
    saved_files = require_unique(
        list_saved_files(store.spark, folder, PRICE_FILES), LOADED_FILES.key
    )

    def load_new_files(transaction: Transaction) -> int:
        new_files, count = checkpoint_with_metric(
            filter_new_rows(transaction, LOADED_FILES, saved_files), F.count("*")
        )
        if not count:
            return 0
        manifest = new_files.select(*LOADED_FILES.columns, "country_code")
        with cached(
            validate_price_lines(
                read_records(manifest, Folder(store.spark, folder).uri, split_bytes)
            )
        ) as lines:
            accepted_count, rejected_count, _ = run_concurrently(
                store.spark,
                lambda: transaction.append(
                    ACCEPTED_LINES, lines.filter("reason IS NULL")
                ),
                lambda: transaction.append(
                    REJECTED_LINES, lines.filter("reason IS NOT NULL")
                ),
                lambda: transaction.append(LOADED_FILES, new_files),
            )
        log.info(
            "%d CSV files: %d lines kept, %d dropped",
            count,
            accepted_count,
            rejected_count,
        )
        return count

    with cached(saved_files):
        return store.run(load_new_files)


def read_lines_with_outcome(snapshot: Snapshot) -> DataFrame:
    """Return all loaded lines with an ``outcome``: ``kept`` or the rejection reason. Rejected lines have null values."""
    accepted = snapshot.read(ACCEPTED_LINES).withColumn("reason", lit("kept"))
    lines = (
        snapshot.read(REJECTED_LINES)
        .drop("raw_text")
        .unionByName(accepted, allowMissingColumns=True)
    )
    return lines.withColumnRenamed("reason", "outcome")
