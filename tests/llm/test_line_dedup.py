from __future__ import annotations

import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from leanseason.llm import line_dedup
from leanseason.llm.line_dedup import (
    CACHE_BYTES,
    LineIndex,
    ShardCache,
    build_line_index,
    drop_common_lines,
)
from leanseason.llm.perfect_hash import PerfectHash
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    ascii_lower,
    documents,
    get_executed_plan,
    generate_text,
    with_edge_case_rows,
)


def key(line: str) -> str:
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


def reference_line_dedup(
    rows: list[tuple], corpus: list[tuple], least: int = 10
) -> list[tuple]:
    doc_freqs = Counter(
        line_key
        for _, text in corpus
        for line_key in set(map(key, (text or "").split("\n")))
        if line_key
    )
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if doc_freqs[key(line)] < least]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def build_corpus() -> list[tuple]:
    rng = random.Random(1)
    line_pool = [generate_text(rng, 4) for _ in range(150)] + [
        "Menu",
        " MENU\r",
        "menu\u00a0",
        "É",
        "é",
        "",
        " ",
    ] * 6
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(300)
    ]
    boundary_texts = ["nine\nnine\nten"] * 9 + ["ten"]
    return with_edge_case_rows(
        [*texts, *boundary_texts, "\n".join(f"line {n}\nmenu" for n in range(5000))]
    )


@pytest.fixture(scope="module")
def index(spark):
    return build_line_index(
        documents(spark, build_corpus()), least_documents=1, shard_lines=700
    )


@pytest.mark.parametrize("cache_bytes", [CACHE_BYTES, 15_000])
def test_drops_common_lines_without_shuffle_regardless_of_cache_size(
    spark, index, monkeypatch, cache_bytes
):
    monkeypatch.setattr(line_dedup, "SWEEP_LINES", 50_000)
    rows = build_corpus()
    unindexed_rows = [(-n, f"unknown {n}\nten") for n in range(1, 25_000)]
    input_df = documents(spark, rows + unindexed_rows).coalesce(1)
    result_df = drop_common_lines(input_df, index=index, cache_bytes=cache_bytes)
    assert result_df.columns == [
        *input_df.columns,
        "n_dropped",
    ] and "Exchange" not in get_executed_plan(result_df)
    assert_same_rows(
        collect_rows(result_df, "doc_id", "text", "n_lines", "n_dropped"),
        reference_line_dedup(rows + unindexed_rows, rows),
    )


def test_shards_are_compact_and_small_cache_refetches_only_uncached_shards(index):
    assert (
        index.shards > 5
        and sum(index.fetch(n).size for n in range(index.shards))
        < 10.5 * 700 * index.shards
    )
    cache = ShardCache(index, most_bytes=15_000)
    hashes = np.arange(1000)
    with mock.patch.object(
        LineIndex, "fetch", autospec=True, side_effect=LineIndex.fetch
    ) as fetch_spy:
        assert not any(cache.probe(hashes, hashes).any() for _ in range(2))
    assert fetch_spy.call_count == 2 * index.shards - 2


def test_raises_when_index_is_missing_or_its_threshold_is_too_high(spark, tmp_path):
    missing_index = LineIndex(f"file:{tmp_path}/gone", shards=1, least_documents=10)
    with pytest.raises(FileNotFoundError):
        missing_index.fetch(0)
    with pytest.raises(ValueError, match="at least 10"):
        drop_common_lines(documents(spark, []), least_documents=5, index=missing_index)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, "\n \n")], [(1, "only\n")]]
)
def test_handles_empty_blank_and_single_line_corpora(spark, rows):
    result_df = drop_common_lines(documents(spark, rows), least_documents=1)
    assert_same_rows(
        collect_rows(result_df, "doc_id", "text", "n_lines", "n_dropped"),
        reference_line_dedup(rows, rows, least=1),
    )


@pytest.mark.parametrize("count", [0, 1, 2, 63, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.arange(count, dtype=np.uint64) << 40
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.numbers(keys)) == list(range(count))
    assert 8 * perfect_hash.words.nbytes <= 3.5 * count + 256
    assert all(-1 <= slot < count for slot in perfect_hash.numbers(keys + 1))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.array([1, 2, 1], np.uint64))
