"""Language-independent line features: length, character classes, word lengths and repetition.

Each feature is discretised into ``LEVELS`` bins so that a linear model can learn a non-linear response to it.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leanseason.llm.buffers import extract_byte_runs, mix64, unpack

LEVELS = 12

# Character classes of UTF-8 bytes. Any byte not listed is classed as a symbol.
CHAR_CLASSES = {
    "space": string.whitespace.encode(),
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "enclosing": b"\"'()-",
    "non_ascii": bytes(range(0xC0, 0x100)),
    "continuation": bytes(range(0x80, 0xC0)),
}
_CHAR_CLASS_NAMES = (*CHAR_CLASSES, "symbol")
_EXPLICIT_BYTE_CLASSES = {
    byte: class_id
    for class_id, members in enumerate(CHAR_CLASSES.values())
    for byte in members
}
_BYTE_TO_CLASS = np.array(
    [_EXPLICIT_BYTE_CLASSES.get(byte, len(CHAR_CLASSES)) for byte in range(256)],
    np.uint8,
)
_IS_WORD_BYTE = _BYTE_TO_CLASS != _CHAR_CLASS_NAMES.index("space")

# Most function words are at most this many bytes long, and keyword lists lack them.
SHORT_WORD_LENGTH = 3


class LineFeatures(NamedTuple):
    """Per-line feature bins (``levels``) and lengths (``characters``), with each text's line offsets (``bounds``)."""

    levels: np.ndarray
    characters: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineFeatures:
        """Extract features for each text independently. Texts split on line feeds, so an empty text has one line."""
        split = pc.split_pattern(texts, "\n")
        lines = split.flatten()
        text_ids = pc.list_parent_indices(split).to_numpy().astype(np.int64)
        offsets = split.offsets.to_numpy().astype(np.int64)
        line_lengths = pc.utf8_length(lines).to_numpy()
        line_ids = np.arange(len(lines))
        features = [
            _bit_length(line_lengths),
            (line_ids == offsets[text_ids])
            + 2 * (line_ids == offsets[text_ids + 1] - 1),
            _bit_length(
                _occurrence_counts(
                    text_ids << 32 | lines.dictionary_encode().indices.to_numpy()
                )
                - 1
            ),
            *_character_features(lines, line_lengths),
            *_word_features(lines, text_ids),
        ]
        return cls(
            np.stack(features, axis=1, dtype=np.uint8, casting="unsafe"),
            line_lengths,
            offsets,
        )


def _character_features(lines: pa.Array, line_lengths: np.ndarray) -> list[np.ndarray]:
    """Return each line's binned character class ratios and the classes of its first and last non-whitespace bytes."""
    data, offsets = unpack(pc.ascii_trim_whitespace(lines), np.uint8)
    classes = np.append(_BYTE_TO_CLASS[data], np.uint8(len(_CHAR_CLASS_NAMES)))
    non_blank = np.diff(offsets) > 0
    class_ids = (
        class_id
        for class_id, name in enumerate(_CHAR_CLASS_NAMES)
        if name != "continuation"
    )
    counts = (
        np.add.reduceat(classes == class_id, offsets[:-1], dtype=np.int32) * non_blank
        for class_id in class_ids
    )
    first_class = classes[offsets[:-1]] * non_blank
    last_class = classes[offsets[1:] - 1] * non_blank
    return [*(_share(count, line_lengths) for count in counts), first_class, last_class]


def _word_features(lines: pa.Array, text_ids: np.ndarray) -> list[np.ndarray]:
    """Return word count, word length and repetition features (within the line, the previous line and the text)."""
    words, line_ids = extract_byte_runs(lines, _IS_WORD_BYTE)
    word_ids = words.dictionary_encode().indices.to_numpy()
    word_lengths = pc.binary_length(words).to_numpy()
    word_counts = np.bincount(line_ids, minlength=len(lines))

    def bin_word_ratio(matched_line_ids: np.ndarray) -> np.ndarray:
        return _share(np.bincount(matched_line_ids, minlength=len(lines)), word_counts)

    line_word_keys, _ = np.unique(line_ids << 32 | word_ids, return_counts=True)
    overlap_line_ids = (
        np.intersect1d(line_word_keys, line_word_keys + (1 << 32), assume_unique=True)
        >> 32
    )
    word_text_ids = text_ids[line_ids]
    trigram_starts = np.flatnonzero(word_text_ids[2:] == word_text_ids[:-2])
    trigram_hashes = word_text_ids[trigram_starts].astype(np.uint64)
    for offset in range(3):
        trigram_hashes = (
            mix64(trigram_hashes)
            + word_ids[trigram_starts + offset].astype(np.uint64)
            + np.uint64(1)
        )
    return [
        _bit_length(word_counts),
        np.minimum(
            np.bincount(line_ids, word_lengths, len(lines))
            // np.maximum(word_counts, 1),
            LEVELS - 1,
        ),
        bin_word_ratio(line_ids[word_lengths <= SHORT_WORD_LENGTH]),
        _share(
            word_counts - np.bincount(line_word_keys >> 32, minlength=len(lines)),
            word_counts,
        ),
        bin_word_ratio(
            line_ids[1:][
                (word_ids[1:] == word_ids[:-1])
                & (word_text_ids[1:] == word_text_ids[:-1])
            ]
        ),
        bin_word_ratio(
            overlap_line_ids[
                text_ids[overlap_line_ids] == text_ids[overlap_line_ids - 1]
            ]
        ),
        bin_word_ratio(
            line_ids[trigram_starts[_occurrence_counts(trigram_hashes) > 1]]
        ),
    ]


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return the number of occurrences of each element's value."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes]


def _bit_length(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each count, capped at ``LEVELS - 1``."""
    return np.minimum(np.frexp(counts)[1], LEVELS - 1).astype(np.uint8)


def _share(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Bin ``counts / totals``, reserving bin 0 for zero. Small ratios get finer bins, as changes there matter more."""
    return np.ceil(np.sqrt(counts / np.maximum(totals, 1)) * (LEVELS - 1)).astype(
        np.uint8
    )
