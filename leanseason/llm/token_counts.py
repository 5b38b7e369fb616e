"""Count unigram tokens per text without materialising the tokens (Kudo, 2018).

An Aho-Corasick automaton finds the vocabulary matches in a word, and the Viterbi recurrence tracks only the best
score and its token count. The rules follow the Unigram model in the ``tokenizers`` library:

* scores are summed in double precision, and ties go to the path with the longest final piece;
* an out-of-vocabulary character scores ``UNKNOWN_PENALTY`` below the lowest-scoring piece;
* with byte fallback it counts as one token per UTF-8 byte; otherwise consecutive unknowns count as one token.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from leanseason.llm.buffers import (
    offsets_from_sizes,
    cache_per_worker,
    slice_batches,
    unpack,
)
from leanseason.llm.columns import or_empty
from leanseason.llm.tokenizing import WordCache, split_texts

UNKNOWN_PENALTY = 10.0
SPACE = "▁"


def count_tokens(documents: DataFrame, model_file: str | Path) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per row, using a SentencePiece model's normaliser, pieces and scores.

    Every model is treated as a unigram vocabulary, so counts for a BPE model differ from its actual tokenisation.
    BOS and EOS tokens are not counted, so null and empty texts count as 0. Runtime is linear in text length. Null
    and duplicate ids are passed through, and empty input returns no rows.
    """
    model_proto = Path(model_file).read_bytes()
    get_model = cache_per_worker(
        documents.sparkSession, lambda: _load_model(model_proto)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            processor, counter = get_model()
            normalised = pa.array(
                [processor.normalize(text) for text in batch["text"].to_pylist()],
                pa.string(),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": counter.count_texts(normalised)}
            )

    texts = documents.select(col("doc_id").cast("long"), or_empty("text").alias("text"))
    return texts.mapInArrow(count_partition, "doc_id long, n_tokens long")


def _load_model(model_proto: bytes) -> tuple[SentencePieceProcessor, UnigramCounter]:
    processor = SentencePieceProcessor(model_proto=model_proto)
    piece_ids = list(range(len(processor)))
    return processor, UnigramCounter(
        dict(zip(processor.id_to_piece(piece_ids), processor.get_score(piece_ids)))
    )


class UnigramCounter:
    """Token counter for normalised texts, built from a mapping of piece to score."""

    def __init__(self, scores: Mapping[str, float]):
        self._matches = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matches.add_word(piece, (len(piece), score, 1))
        self._matches.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._has_bytes = all(f"<0x{byte:02X}>" in scores for byte in range(256))
        self._splits_at_spaces = SPACE in scores and not any(
            map(re.compile(f"[^{SPACE}]{SPACE}").search, scores)
        )
        self._memo = WordCache(
            lambda words: pa.array(map(self.count, words), pa.int64(), size=len(words))
        )

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text. Words are counted independently if no piece spans the start of a run of spaces."""
        if not self._splits_at_spaces:
            return np.array([self.count(text) for text in texts.to_pylist()], np.int64)
        data, text_offsets = unpack(texts, np.uint8)
        byte0, byte1, byte2 = SPACE.encode()
        space_offsets = np.flatnonzero(
            (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        )
        words, word_offsets = split_texts(
            data, text_offsets, space_offsets[np.diff(space_offsets, prepend=0) != 3]
        )
        return np.diff(offsets_from_sizes(self._memo(words).to_numpy())[word_offsets])

    def count(self, text: str) -> int:
        """Return the token count of the Viterbi path. Matches are ordered by end position, then longest first."""
        matches = self._matches.iter(text)
        if not self._characters.issuperset(text):
            matches = sorted(
                [*matches, *self._unknown_matches(text)], key=lambda match: match[0]
            )
        best_scores = [0.0] + [-math.inf] * len(text)
        token_counts = [0] * (len(text) + 1)
        unknown_run_end = -1
        for last_index, (length, score, count) in matches:
            end = last_index + 1
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                if count is None:
                    count = int(unknown_run_end != last_index)
                    unknown_run_end = end
                best_scores[end], token_counts[end] = (
                    path_score,
                    token_counts[end - length] + count,
                )
        return token_counts[-1]

    def _unknown_matches(
        self, text: str
    ) -> Iterator[tuple[int, tuple[int, float, int | None]]]:
        """Yield a match per out-of-vocabulary character. The count is None when it depends on the previous token."""
        for position, character in enumerate(text):
            if character not in self._characters:
                yield position, (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._has_bytes else None,
                )
