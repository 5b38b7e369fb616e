"""Score document quality by labelling each line as good or bad with a conditional random field (CRF).

A line's label depends on its own features and on the features and labels of its two neighbours. A document's score is
the length-weighted mean probability that its lines are good, i.e. the expected fraction of good text.

Labels exist only at document level, and lines inherit them. From those alone the CRF would learn that labels never
change, so training documents are concatenated into longer chains that contain transitions between good and bad spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from leanseason.llm.buffers import offsets_from_sizes, pack, slice_batches, unpack
from leanseason.llm.chain_field import LinearChainCRF
from leanseason.llm.columns import or_empty
from leanseason.llm.line_features import LEVELS, LineFeatures
from leanseason.operators.execution import checkpointed

DOCUMENTS_PER_CHAIN = 2

# Maximum fraction of the sample's line limit that a single document may use.
MAX_SHARE = 0.1


def fit_line_classifier(
    documents: DataFrame,
    labels: DataFrame,
    most_documents: int = 10_000,
    most_lines: int = 100_000,
    penalty: float = 1.0,
    steps: int = 60,
) -> LinearChainCRF:
    """Fit the CRF on documents whose ``doc_id`` has a ``label`` of 1 (good) or 0 (bad) in ``labels``.

    Samples by hash up to ``most_documents`` whole texts with at most ``most_lines`` lines in total. Only their features
    are collected to the driver, at one byte each. Null or invalid labels, null ids and ids with conflicting labels are
    excluded, and examples are deduplicated by text and label. With no labelled documents, every score is 0.5.
    """
    valid = labels.filter(col("label").isin(0, 1)).join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    label_range = valid.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label"), F.max("label").alias("highest")
    )
    sampled_labels = (
        label_range.filter("label = highest")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(most_documents)
    )
    texts = documents.select("doc_id", or_empty("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    hashed = texts.select(xxhash64("text", "label").alias("draw"), "label", "text")
    features = hashed.mapInArrow(
        _with_line_features, "draw long, label int, lines long, levels binary"
    )
    examples = checkpointed(
        features.filter(col("lines") <= most_lines * MAX_SHARE).dropDuplicates(["draw"])
    )

    sizes = examples.select("draw", "lines").orderBy("draw").limit(most_documents)
    cumulative_lines = F.sum("lines").over(Window.orderBy("draw"))
    within_limit = sizes.withColumn("fits", cumulative_lines <= most_lines).filter(
        "fits"
    )
    sample = (
        examples.join(broadcast(within_limit), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )

    line_counts = sample["lines"].to_numpy()
    n_features = LineFeatures.of(pa.array([""])).levels.shape[1]
    levels = unpack(sample["levels"], np.uint8)[0].reshape(-1, n_features)
    offsets = offsets_from_sizes(line_counts)
    chains = np.append(offsets[:-1:DOCUMENTS_PER_CHAIN], offsets[-1])
    return LinearChainCRF.fit(
        levels,
        chains,
        np.repeat(sample["label"].to_numpy(), line_counts),
        LEVELS,
        penalty,
        steps,
    )


def score_documents(documents: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and ``line_scores`` (each line's probability of being good).

    Scores depend only on the text, which is never truncated. Lines are weighted by character count plus one, so null
    or empty text scores as a single blank line. Identical texts get identical scores, duplicate rows and null ids are
    preserved, and other columns are ignored. Empty input returns no rows. No shuffle is required.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            levels, char_counts, offsets = LineFeatures.of(batch["text"])
            good_probs = model.marginals(levels, offsets)
            weights = char_counts + 1.0
            scores = np.add.reduceat(
                good_probs * weights, offsets[:-1]
            ) / np.add.reduceat(weights, offsets[:-1])
            line_scores = pa.ListArray.from_arrays(
                offsets.astype(np.int32), good_probs.astype(np.float32)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "line_scores": line_scores}
            )

    texts = documents.select(col("doc_id").cast("long"), or_empty("text").alias("text"))
    return texts.mapInArrow(
        score_batches, "doc_id long, score double, line_scores array<float>"
    )


def _with_line_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        levels, _, offsets = LineFeatures.of(batch["text"])
        with_line_counts = batch.drop_columns("text").append_column(
            "lines", pa.array(np.diff(offsets))
        )
        yield with_line_counts.append_column(
            "levels", pack(levels.ravel(), offsets * levels.shape[1])
        )
