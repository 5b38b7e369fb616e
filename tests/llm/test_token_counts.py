"""Test token counts against the output of the reference tokenizer libraries."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from leanseason.llm.settings import COUNTING_VOCABULARY, read_corpus_table
from leanseason.llm.token_counts import UnigramCounter, count_tokens
from leanseason.llm.tokenizing import tokenizer_file
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, with_edge_case_rows


@pytest.mark.parametrize("has_bytes", [False, True])
@pytest.mark.parametrize("inner", ["abc", "abc▁"])
def test_counts_match_reference_for_vocabularies_with_tied_scores(has_bytes, inner):
    rng = random.Random(1)
    for _ in range(40):
        pieces = {
            rng.choice("abcé▁▁") + "".join(rng.choices(inner, k=rng.randint(0, 3)))
            for _ in range(30)
        }
        scores = {"<unk>": 0.0}
        scores |= {
            piece: -float(len(piece) + rng.choice((0, 0, 1)))
            for piece in sorted(pieces | {"▁▁"})
        }
        scores |= {f"<0x{byte:02X}>": 0.0 for byte in range(256 * has_bytes)}
        model = Unigram(list(scores.items()), 0, has_bytes)
        texts = [
            "".join(rng.choices("aaabbbcc▁▁é😀", k=rng.randint(0, 30)))
            for _ in range(60)
        ]
        expected = [len(model.tokenize(text)) for text in texts]
        assert UnigramCounter(scores).count_texts(pa.array(texts)).tolist() == expected


def test_tie_break_prefers_longest_final_piece_over_fewer_tokens():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "cd": -2.0, "abc": -3.0}
    assert UnigramCounter(scores).count("abcd") == 3


def test_count_tokens_matches_full_text_tokenization(spark, data_root):
    model_path = tokenizer_file(COUNTING_VOCABULARY)
    processor = SentencePieceProcessor(model_file=str(model_path))
    model = Unigram(
        [
            (processor.id_to_piece(piece_id), processor.get_score(piece_id))
            for piece_id in range(len(processor))
        ],
        0,
        True,
    )
    sample_df = read_corpus_table(spark, str(data_root / "sf0.001"), "documents")
    rows = with_edge_case_rows(text for (text,) in collect_rows(sample_df, "text"))
    expected = [
        (doc_id, len(model.tokenize(processor.normalize(text or ""))))
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_rows(count_tokens(documents(spark, rows), model_path)), expected
    )
    assert collect_rows(count_tokens(documents(spark, []), model_path)) == []
