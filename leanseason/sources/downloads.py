"""Read price lines from the downloads selected by the catalog, stored either as table rows or as files."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from leanseason.operators.execution import checkpointed
from leanseason.operators.keyed import require_unique
from leanseason.operators.sieve import prefilter_by_keys
from leanseason.schemas import PRICE_FILES
from leanseason.sources.csv_splits import SPLIT_BYTES, read_records
from leanseason.sources.landing import list_saved_files
from leanseason.sources.price_files import (
    validate_price_lines,
    select_file_ids,
    parse_price_lines,
)
from leanseason.storage.files import Folder


@dataclass(frozen=True)
class SavedDownloads:
    """A landing folder of CSV files of any size. Each task reads about ``split_bytes`` bytes."""

    folder: str
    split_bytes: int = SPLIT_BYTES


type Downloads = DataFrame | SavedDownloads


class SelectedPriceLines(NamedTuple):
    """Valid price ``lines``. If ``file_ids`` is set, the caller must filter the lines to those files."""

    lines: DataFrame
    file_ids: DataFrame | None = None


def picked_lines(downloads: Downloads, datasets: DataFrame) -> SelectedPriceLines:
    """Parse the files referenced as a dataset's CSV resource, without shuffling their content.

    Unselected saved files, such as archive copies, are never opened. For table input, the only unselected files
    parsed are the few Bloom filter false positives.
    """
    if isinstance(downloads, SavedDownloads):
        return SelectedPriceLines(_read_downloaded_lines(downloads, datasets))
    file_ids = select_file_ids(downloads, datasets)
    return SelectedPriceLines(
        parse_price_lines(prefilter_by_keys(downloads, file_ids, ["file_id"])), file_ids
    )


def _read_downloaded_lines(downloads: SavedDownloads, datasets: DataFrame) -> DataFrame:
    spark = datasets.sparkSession
    all_files = checkpointed(
        require_unique(
            list_saved_files(spark, downloads.folder, PRICE_FILES), ["file_id"]
        )
    )
    selected_files = checkpointed(
        all_files.join(select_file_ids(all_files, datasets), "file_id")
    )
    metadata = selected_files.select("file_id", "country_code", "path", "size_bytes")
    lines = validate_price_lines(
        read_records(
            metadata, Folder(spark, downloads.folder).uri, downloads.split_bytes
        )
    )
    return (
        lines.filter("reason IS NULL")
        .withColumnRenamed("position", "line_no")
        .drop("reason", "raw_text")
    )
