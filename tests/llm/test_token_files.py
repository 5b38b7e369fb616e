from __future__ import annotations

import json
import math
import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leanseason.llm import buffers, tokenizing
from leanseason.llm.elias_fano import EliasFano
from leanseason.llm.settings import FILE_VOCABULARY, PACKING_VOCABULARY
from leanseason.llm.token_files import TokenFile, read_token_files, write_token_files
from leanseason.llm.tokenizing import Encoder, Vocabulary, tokenizer_file
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
)

FRAGMENTS = (*"aZé1'.,!<_あ😀Σ́", *" \n\t\r\x1c\x85    　")
FRAGMENTS += (" ", "  ", "word", "'s", "<|endoftext|>")


def assert_matches_reference_tokenizer(tokenizer_path) -> None:
    rng = random.Random(1)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(3000)
    ]
    encoder = Encoder(Vocabulary.load(tokenizer_path, 2))
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    for batch_start, batch_end in ((0, 2), (2, 1500), (1500, len(texts))):
        ids, bounds = encoder(pa.array(texts)[batch_start:batch_end])
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
            for text in texts[batch_start:batch_end]
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


@pytest.mark.parametrize("name", [FILE_VOCABULARY, PACKING_VOCABULARY])
def test_per_word_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 500)
    assert Vocabulary.load(tokenizer_file(name), 2).splits_words
    assert_matches_reference_tokenizer(tokenizer_file(name))


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer_config = json.loads(
        tokenizer_file(FILE_VOCABULARY).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    assert not Vocabulary.load(tmp_path / "other.json", 2).splits_words
    assert_matches_reference_tokenizer(tmp_path / "other.json")


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), max_size=600).map(sorted)
)
def test_elias_fano_round_trip(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_offsets_use_near_optimal_space():
    lengths = np.random.default_rng(2).geometric(1 / 1000, 20_000)
    lengths[7000] = 3_000_000
    encoded = EliasFano.encode(lengths.cumsum())
    assert np.array_equal(encoded.take(np.arange(20_000)), lengths.cumsum())
    assert 8 * len(encoded.to_bytes()) / 20_000 <= math.log2(lengths.mean()) + 2.4
    with pytest.raises(IndexError):
        encoded.take([20_000])
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(lengths)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_file_round_trip_returns_complete_documents_in_id_order(
    spark, tmp_path, monkeypatch, end_id
):
    monkeypatch.setattr(buffers, "SLICE_BYTES", 2000)
    rng = random.Random(3)
    tokenizer_path = tokenizer_file(FILE_VOCABULARY)
    output_dir = tmp_path / "token files 100%"
    rows = with_edge_case_rows(
        generate_text(rng, rng.randint(1, 80)) for _ in range(300)
    )
    write_token_files(
        documents(spark, rng.sample(rows, len(rows))),
        Vocabulary.load(tokenizer_path, end_id),
        str(output_dir),
        1500,
    )
    # Simulate a truncated file left behind by a failed task.
    (output_dir / "unlisted.tokens").write_bytes(b"cut off")
    stored_rows = sorted(
        collect_rows(
            read_token_files(spark, str(output_dir)),
            "start",
            "doc_id",
            "n_tokens",
            "ids",
        )
    )
    starts, doc_ids, lengths, token_buffers = zip(*stored_rows)
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id))
        for doc_id, text in rows
    ]
    assert_same_rows(
        [
            (doc_id, tuple(np.frombuffer(buffer, "<u4").tolist()))
            for doc_id, buffer in zip(doc_ids, token_buffers)
        ],
        expected,
    )
    assert starts == (0, *accumulate(lengths[:-1])) and [
        4 * length for length in lengths
    ] == list(map(len, token_buffers))
    assert (
        doc_ids == (None, None, *sorted(doc_ids[2:]))
        and len(list(output_dir.glob("*.tokens"))) > 12
    )
    with pa.OSFile(str(min(output_dir.glob("*.tokens")))) as stream:
        assert TokenFile(stream).documents(3, 4)["ids"].to_pylist() == [
            token_buffers[3]
        ]
    with pa.OSFile(str(output_dir / "unlisted.tokens")) as stream, pytest.raises(
        ValueError, match="cut off"
    ):
        TokenFile(stream)


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    vocabulary = Vocabulary.load(tokenizer_file(FILE_VOCABULARY), 2)
    write_token_files(documents(spark, []), vocabulary, str(tmp_path))
    assert collect_rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "text")]), vocabulary, str(tmp_path))
