"""Tests that CSV parsing is independent of split boundaries. All files are synthetic, many deliberately malformed."""

from __future__ import annotations

import csv
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from leanseason.plans import csv_loads
from leanseason.plans.csv_loads import REJECTED_LINES, ACCEPTED_LINES
from leanseason.schemas import PRICE_FILES
from leanseason.sources import csv_splits
from leanseason.sources.csv_splits import CsvFile
from leanseason.sources.landing import save_with_metadata
from leanseason.sources.price_files import parse_price_lines
from tests.build import create_df, price_file
from tests.compare import collect_rows, collect_sorted_rows
from tests.failures import Stopped, stopping_at_commit, writes

HEADER = "date,cm_name,mkt_name,mp_price"


def read_in_splits(content: bytes, split_bytes: int) -> list[bytes | None]:
    file = CsvFile(pa.BufferReader(content))
    in_quotes = False
    records = []
    for start in range(0, len(content), split_bytes):
        end = min(start + split_bytes, len(content))
        split_records = file.records(start, end, in_quotes)
        count, in_quotes = file.summary(start, end, in_quotes)
        assert count == len(split_records)
        records += split_records
    assert not records or file.header() == records[0]
    return records


def cells(text: str) -> list[list[str]]:
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def test_records_match_stdlib_csv_for_any_split_size(monkeypatch):
    monkeypatch.setattr(CsvFile, "READ_AHEAD", 3)
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(
            rng.choices(
                ['"', '"', ",", "\n", "\r\n", "\r", "a", "é", " "], k=rng.randrange(25)
            )
        )
        content = text.encode(rng.choice(["utf-8", "utf-8-sig"]))
        unsplit_records = read_in_splits(content, 1000)
        assert [cells(record.decode()) for record in unsplit_records] == [
            [row] for row in cells(text)
        ]
        assert all(
            read_in_splits(content, size) == unsplit_records for size in (1, 2, 7)
        )


@pytest.mark.parametrize("size", [5, 1000])
def test_unclosed_quote_does_not_buffer_rest_of_file(monkeypatch, size):
    monkeypatch.setattr(CsvFile, "READ_AHEAD", 8)
    monkeypatch.setattr(csv_splits, "LONGEST_RECORD", 20)
    assert read_in_splits(b'a\nb\n"c\n' + b"d\n" * 100, size) == [b"a", b"b", None]


def test_large_file_is_split_across_tasks_and_preserves_line_order(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_splits, "PIECE_RECORDS", 7)
    rng = random.Random(2)
    market_names = [
        "Épi",
        '"Port, ""old""\r\n2024-01,Yam,Hill,9"',
        '5" pier',
        "",
        f'"{"long\n" * 900}"',
    ]
    lines = [
        f"2024-0{n % 9 + 1},Yam,{rng.choices(market_names, [50, 30, 10, 9, 1])[0]},{n}"
        for n in range(500)
    ]
    contents = ["\N{BYTE ORDER MARK}" + "\r\n\n".join([HEADER, *lines]), "", HEADER]
    contents += ["price,mktName,cmName,date\n1,P,Y,2024-05"]
    files = create_df(
        spark,
        PRICE_FILES,
        [price_file(n, content, url="u" * 400) for n, content in enumerate(contents)],
    )
    save_with_metadata(files, str(tmp_path / "saved"), PRICE_FILES)
    assert (
        csv_loads.load_csv_folder(store, str(tmp_path / "saved"), split_bytes=1009) == 4
    )

    accepted_df = store.read(ACCEPTED_LINES)
    expected_df = parse_price_lines(files).withColumn("position", col("line_no") - 1)
    assert collect_sorted_rows(accepted_df) == collect_sorted_rows(
        expected_df, *ACCEPTED_LINES.columns
    )
    assert collect_sorted_rows(
        csv_loads.read_lines_with_outcome(store.snapshot()), "file_id", "position"
    ) == [
        *((0, n) for n in range(500)),
        (3, 0),
    ]
    parts = [
        pq.ParquetFile(uri.removeprefix("file://")).read().to_pylist()
        for uri in sorted(accepted_df.inputFiles())
    ]
    written_keys = [(row["file_id"], row["position"]) for part in parts for row in part]
    assert len(parts) >= 6 and written_keys == sorted(written_keys)


def test_rejected_lines_are_quarantined_and_each_file_is_loaded_once(
    spark, store, tmp_path
):
    partition_dir = tmp_path / "saved" / "country_code=XBE"
    partition_dir.mkdir(parents=True)
    lines = {"#tag": "bad_date", "2024-13,Y,P,1": "bad_date", "2019-12,,P,x": "too_old"}
    lines |= {"2024-01, ,P,x": "missing_field", "2024-01,Y,P, ": "missing_field"}
    lines |= {'2024-01,Y,P,"1,250.5"': "bad_number", "2024-01,Y,P,2": None}
    (partition_dir / "1.csv").write_text("\n".join([HEADER, *lines]))
    (partition_dir / "2.csv.part").write_text(f"{HEADER}\n2024-02,Y,P,3")
    with stopping_at_commit(writes(ACCEPTED_LINES)), pytest.raises(Stopped):
        csv_loads.load_csv_folder(store, str(partition_dir.parent))
    assert store.latest().number == 0
    assert [
        csv_loads.load_csv_folder(store, str(partition_dir.parent)) for _ in range(2)
    ] == [1, 0]
    expected_rejects = [
        (1, n, "XBE", reason, line)
        for n, (line, reason) in enumerate(lines.items())
        if reason
    ]
    assert collect_sorted_rows(store.read(REJECTED_LINES)) == expected_rejects
    assert (
        collect_rows(store.read(ACCEPTED_LINES), "position", "price_local"),
        store.latest().number,
    ) == ([(6, 2)], 1)
