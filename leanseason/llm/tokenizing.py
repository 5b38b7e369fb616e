"""Batch tokenisation within a Spark task, with results cached per distinct word.

Most words in a corpus are repeats, and a tokenizer that pre-tokenises into words encodes each word the same way
regardless of context. All other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from leanseason.llm.buffers import offsets_from_sizes, pack, unpack

TOKEN_ID = np.dtype("<u4")
REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 4096
WORDS_PER_TEXT = 64

# Tokenizer pipeline steps whose output is unchanged when the text is first split at word boundaries.
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``). Only the driver needs it."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Cache for an expensive per-word function, limited to the first ``REMEMBERED_WORDS`` distinct words."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.binary())
        self._results = compute([])

    def __call__(self, words: pa.BinaryArray) -> pa.Array:
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        misses = (
            dict_encoded.dictionary[n_cached:]
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        new_results = (
            self._compute(misses[i : i + WORDS_PER_CALL])
            for i in range(0, len(misses), WORDS_PER_CALL)
        )
        results = pa.concat_arrays([self._results, *new_results])
        self._words, self._results = (
            dict_encoded.dictionary[:REMEMBERED_WORDS],
            results[:REMEMBERED_WORDS],
        )
        return results.take(dict_encoded.indices[n_cached:])


def split_texts(
    data: np.ndarray, text_offsets: np.ndarray, splits: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts at the given byte positions and return the segments and each text's offsets into them."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits] = is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return pack(data, segment_offsets), np.searchsorted(segment_offsets, text_offsets)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON definition and the EOS token id appended to every document."""

    definition: str
    end_id: int
    splits_words: bool

    @classmethod
    def load(cls, path: str | Path, end_id: int) -> Vocabulary:
        definition = Path(path).read_text(encoding="utf-8")
        return cls(definition, end_id, _splits_words(json.loads(definition)))


def _splits_words(settings: dict) -> bool:
    normalizer = settings["normalizer"] or {"normalizers": []}
    pre_tokenizer = settings["pre_tokenizer"] or {}
    first_pre_tokenizer = (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
    return (
        all(
            step in LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and any(
            splitter.items() <= first_pre_tokenizer.items()
            for splitter in WORD_SPLITTERS
        )
        and not any(
            token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in settings["added_tokens"]
        )
        and not settings["model"].get("dropout")
    )


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)`` that appends EOS and never truncates."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = _separator(self._tokenizer)
        self._memo = WordCache(
            self._encode_joined if self._separator else self._encode_each
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if self._vocabulary.splits_words:
            data, text_offsets = unpack(texts, np.uint8)
            words, word_offsets = split_texts(
                data, text_offsets, _find_word_boundaries(data)
            )
            tokens, token_offsets = unpack(self._memo(words), TOKEN_ID)
            offsets = token_offsets[word_offsets]
        else:
            tokens, offsets = unpack(self._encode_each(texts.to_pylist()), TOKEN_ID)
        return np.insert(
            tokens, offsets[1:], self._vocabulary.end_id
        ), offsets + np.arange(len(offsets))

    def _encode_each(self, parts: list[str]) -> pa.BinaryArray:
        tokens = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                parts, add_special_tokens=False
            )
        ]
        return pack(
            np.fromiter(chain.from_iterable(tokens), TOKEN_ID),
            offsets_from_sizes(list(map(len, tokens))),
        )

    def _encode_joined(self, words: list[str]) -> pa.BinaryArray:
        """Encode words as separator-joined texts. Equivalent to ``_encode_each``, but faster for many short words."""
        separator = self._separator
        texts = [
            separator.join([*batch, ""]) for batch in batched(words, WORDS_PER_TEXT)
        ]
        tokens, _ = unpack(self._encode_each(texts), TOKEN_ID)
        sep_indices = np.flatnonzero(tokens == self._tokenizer.token_to_id(separator))
        if len(sep_indices) != len(words):
            # A word contains the separator, so fall back to encoding each word separately.
            return self._encode_each(words)
        return pack(
            np.delete(tokens, sep_indices),
            np.append(0, sep_indices - np.arange(len(sep_indices))),
        )


def _separator(tokenizer: Tokenizer) -> str | None:
    """Return an added token that is split off before any other step and cannot merge with adjacent text, or None."""
    added_tokens = [
        token for _, token in sorted(tokenizer.get_added_tokens_decoder().items())
    ]
    for token in added_tokens:
        matches_verbatim = not (
            token.normalized or token.single_word or token.lstrip or token.rstrip
        )
        may_overlap = any(
            token.content[0] in other.content[1:] for other in added_tokens
        )
        is_prefix_of_other = (
            sum(other.content.startswith(token.content) for other in added_tokens) > 1
        )
        if matches_verbatim and not may_overlap and not is_prefix_of_other:
            return token.content
    return None


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 offsets of "," or "." after an ASCII letter, and of a space or LF after non-whitespace."""
    punct_offsets = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    prev_lower = data[punct_offsets - 1] | 0x20
    ws_offsets = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A)) + 3
    # Non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1, E2 or E3.
    maybe_unicode_ws = (data[ws_offsets - 2] == 0xC2) | (
        (data[ws_offsets - 3] >= 0xE1) & (data[ws_offsets - 3] <= 0xE3)
    )
    after_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    after_word = (data[ws_offsets - 1] > 0x20) & ~maybe_unicode_ws
    return np.concatenate([punct_offsets[after_letter], ws_offsets[after_word]])
