"""Tests for the named corpus queries and the corpus pipeline."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from leanseason.llm import queries, settings, sql
from leanseason.llm.tokenizing import tokenizer_file
from leanseason.operators.execution import checkpointed
from tests.compare import assert_matches_sql, collect_rows
from tests.llm.corpus import (
    apply_random_edits,
    generate_text,
    table,
    with_edge_case_rows,
    split_words,
)


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_groups",
        "url_verdicts",
        "deduplicated_lines",
        "source_divergence",
        "filter_interactions",
    ],
)
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        getattr(queries, name)(spark, str(data_dir)),
        getattr(sql, name.upper()),
        data_dir,
    )


def encode_documents(
    spark, data_dir: str, vocabulary: str
) -> list[tuple[int, np.ndarray]]:
    """Encode each full text with the reference tokenizer and return (doc_id, token IDs) pairs sorted by doc_id."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file(vocabulary)))
    rows = sorted(
        collect_rows(
            settings.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    return [
        (
            doc_id,
            np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
            ),
        )
        for doc_id, text in rows
    ]


def test_stored_token_ids_match_reference_offsets_and_checksums(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = []
    start = 0
    for doc_id, ids in encode_documents(spark, data_dir, settings.FILE_VOCABULARY):
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(collect_rows(queries.stored_token_ids(spark, data_dir))) == expected


def test_packed_pieces_match_reference_checksums_and_are_contiguous(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    token_ids_by_doc = dict(
        encode_documents(spark, data_dir, settings.PACKING_VOCABULARY)
    )
    pieces = collect_rows(queries.packed_pieces(spark, data_dir))
    doc_offsets = Counter()
    sequence_offsets = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        ids = token_ids_by_doc[doc_id]
        assert (start, checksum, doc_tokens) == (
            doc_offsets[doc_id],
            zlib.crc32(ids[start : start + length]),
            len(ids),
        )
        doc_offsets[doc_id] += length
    for _, _, length, *_, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[5:]
    ):
        assert offset == sequence_offsets[sequence_id] <= settings.WINDOW - length
        sequence_offsets[sequence_id] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in token_ids_by_doc.items()}


def create_data_dir(spark, data_dir, rows) -> str:
    column_types = dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    )
    table(spark, rows, **column_types).write.parquet(f"{data_dir}/documents.parquet")
    spark.range(100).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    ).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, rng.randint(100, 200)) for _ in range(200)]
    texts = [
        f"{text}\nkalo mi tersun" if i % 5 == 0 else text
        for i, text in enumerate(clean_texts)
    ]
    # Add exact duplicates, near-duplicates and deliberately corrupted texts.
    texts += [
        *clean_texts[:10],
        *(apply_random_edits(rng, text, 1) for text in clean_texts[10:20]),
    ]
    texts += [generate_text(rng, 150).replace(" ", "$$$ ") for _ in range(30)]
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), len(text or "") or None)
        for doc_id, text in with_edge_case_rows(texts)
    ]
    data_dir = create_data_dir(spark, tmp_path, rows)
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(checkpointed(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    filtered, line_deduped, doc_deduped, mixed = (
        collect_rows(df, "doc_id", "text", "n_chars") for df in stage_dfs[1:5]
    )
    assert {text for _, text, _ in filtered} & set(texts) == set(texts[:220])
    assert len(line_deduped) == len(filtered) and all(
        "\nkalo mi" not in text and n_chars == len(text)
        for _, text, n_chars in line_deduped
    )
    assert (
        set(enumerate(clean_texts)) <= {row[:2] for row in doc_deduped}
        and len(doc_deduped) == len(line_deduped) - 21
    )
    assert set(mixed) < set(doc_deduped) and max(Counter(mixed).values()) > 1
    assert Counter(
        collect_rows(stage_dfs[-1].filter("start = 0"), "doc_id")
    ) == Counter(row[:1] for row in mixed)


@pytest.mark.parametrize(
    "name", ["line_dedup", "near_duplicates", "source_mixing", "packing"]
)
def test_downstream_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, name):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in with_edge_case_rows([])
    ]
    data_dir = create_data_dir(spark, tmp_path, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    # Deduplication drops the repeated row and a case-insensitive duplicate. Mixing drops documents with no words.
    dropped_by_stage = {
        "near_duplicates": [(0,), (4,)],
        "source_mixing": [row[:1] for row in rows if not split_words(row[1])],
    }
    expected = Counter(row[:1] for row in rows) - Counter(
        dropped_by_stage.get(name, [])
    )
    assert (
        Counter(
            collect_rows(
                result_df.filter("start = 0") if name == "packing" else result_df,
                "doc_id",
            )
        )
        == expected
    )


def test_interrupted_pipeline_resumes_from_incomplete_stage(
    spark, tmp_path, monkeypatch
):
    first_stage = mock.Mock(return_value=spark.range(3))
    second_stage = mock.Mock(side_effect=[KeyboardInterrupt, spark.range(2)])
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    data_dir = create_data_dir(spark, tmp_path, [])
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.run(spark, data_dir, work=f"{data_dir}/work")
    assert corpus_pipeline.run(spark, data_dir, work=f"{data_dir}/work").count() == 2
    assert (first_stage.call_count, second_stage.call_args.args[1].count()) == (1, 3)


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, create_data_dir(spark, tmp_path, [])))
        == []
    )
