"""Tests for the direct price job on downloads selected from the catalog. All files are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from leanseason.plans import direct
from leanseason.schemas import CATALOG_DATASETS, PRICE_FILES, SERVED_PRICES
from leanseason.sources.downloads import SavedDownloads, picked_lines
from leanseason.sources.landing import save_with_metadata
from tests.build import dataset, create_df, month, price_file
from tests.compare import collect_rows, collect_sorted_rows

HEADER = "date,cm_name,mkt_name,um_name,mp_price"


@pytest.fixture
def files(spark):
    lines = [
        f'2024-0{n % 2 + 1},Yam,"Port\n2024-03,Yam,Hill,KG,{n}",Unit {n},{n}'
        for n in range(400)
    ]
    contents = [
        "\n".join([HEADER, *lines]),
        "price,mktName,cmName,date\n400,Hill,Yam,2024-01",
        None,
        "",
    ]
    archive = [
        price_file(n, f"{HEADER}\n2024-01,Yam,Port,KG,9999") for n in range(10, 30)
    ]
    return create_df(
        spark,
        PRICE_FILES,
        [*(price_file(n, content) for n, content in enumerate(contents)), *archive],
    )


@pytest.fixture
def datasets(spark):
    # The first file is selected twice, and the last URL was never downloaded.
    urls = [f"file-{n}" for n in (0, 0, 1, 2, 3, 4)]
    return create_df(
        spark,
        CATALOG_DATASETS,
        [dataset(n, ("CSV", url), ("CSV", "file-10")) for n, url in enumerate(urls)],
    )


def test_splitting_a_file_preserves_mean_prices_and_first_units(
    store, files, datasets, tmp_path
):
    save_with_metadata(files, str(tmp_path / "saved"), PRICE_FILES)
    direct.run_price_job(
        store, datasets, SavedDownloads(str(tmp_path / "saved"), split_bytes=1009)
    )
    assert collect_sorted_rows(
        store.read(SERVED_PRICES), "period", "unit", "avg_price_local", "market_count"
    ) == [
        (month("2024-01"), "Unit 0", Decimal(200), 201),
        (month("2024-02"), "Unit 1", Decimal(200), 200),
    ]
    assert collect_rows(store.read(direct.KEPT_LINES)) == [("XAB", 401)]


def test_archive_copies_in_a_table_are_not_parsed(files, datasets):
    assert set(collect_rows(picked_lines(files, datasets).lines, "file_id")) == {
        (0,),
        (1,),
    }


def test_empty_directory_yields_no_lines(datasets, tmp_path):
    assert picked_lines(SavedDownloads(str(tmp_path)), datasets).lines.count() == 0
