"""Test per-word encoding against the reference tokenizer's full-text output. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from leanseason.llm.settings import FILE_VOCABULARY, PACKING_VOCABULARY
from leanseason.llm.tokenizing import Encoder, Vocabulary, tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS

FRAGMENTS = (
    "ka",
    "Lo",
    "Σ",
    "İ",
    "\u0301",
    "\u0338",
    "7",
    "'s",
    " ",
    " ",
    "  ",
    "\n",
    "\u00a0",
    ",",
    ".",
    "<|",
    "|>",
)


@pytest.mark.parametrize("name", [FILE_VOCABULARY, PACKING_VOCABULARY])
@pytest.mark.parametrize("added_tokens", [(), ("<|endoftext|>", "<|startoftext|>")])
def test_batched_word_encoding_matches_reference_tokenizer(name, added_tokens):
    vocabulary = Vocabulary.load(tokenizer_file(name), 2)
    rng = random.Random(1)
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    random_texts = [
        "".join(rng.choices(FRAGMENTS + added_tokens, k=rng.randrange(40)))
        for _ in range(1500)
    ]
    for texts in (random_texts, [text or "" for text in EDGE_CASE_TEXTS]):
        ids, bounds = encoder(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [
            doc_token_ids.tolist() for doc_token_ids in np.split(ids, bounds[1:-1])
        ] == expected
