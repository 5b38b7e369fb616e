from __future__ import annotations

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from leanseason.llm import queries
from leanseason.llm.chain_field import LinearChainCRF, forward_backward
from leanseason.llm.line_features import LEVELS, LineFeatures
from leanseason.llm.quality_classifier import fit_line_classifier, score_documents
from leanseason.llm.settings import is_held_out, read_corpus_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    table,
    with_edge_case_rows,
)


def enumerate_labellings(crf: LinearChainCRF, levels: np.ndarray) -> dict[tuple, float]:
    """Return the unnormalised probability of every possible labelling of one sequence."""

    def score(labels):
        window_positions = [
            (position + slot - 1, slot)
            for position, label in enumerate(labels)
            for slot in range(3)
            if label
        ]
        valid_positions = [
            (position, slot)
            for position, slot in window_positions
            if 0 <= position < len(labels)
        ]
        emission_score = sum(
            crf.weights[feature, slot, level]
            for position, slot in valid_positions
            for feature, level in enumerate(levels[position])
        )
        return emission_score + sum(crf.transitions[pair] for pair in pairwise(labels))

    return {
        labels: np.exp(score(labels)) for labels in product((0, 1), repeat=len(levels))
    }


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 1, 10, 12, 17, 18])
    crf = LinearChainCRF(rng.normal(size=(2, 3, 4)), rng.normal(size=(2, 2)))
    levels = rng.integers(4, size=(18, 2))
    marginals = []
    transitions = np.zeros((2, 2))
    log_normaliser = 0
    for start, end in pairwise(bounds):
        weights = enumerate_labellings(crf, levels[start:end])
        normaliser = sum(weights.values())
        marginals += list(
            sum(np.array(labels) * weight for labels, weight in weights.items())
            / normaliser
        )
        log_normaliser += np.log(normaliser)
        for labels, weight in weights.items():
            for pair in pairwise(labels):
                transitions[pair] += weight / normaliser
    actual = forward_backward(crf.log_odds(levels, bounds), crf.transitions, bounds)
    assert all(map(np.allclose, actual, (marginals, transitions, log_normaliser)))


def test_fit_maximises_l2_regularised_log_likelihood():
    rng = np.random.default_rng(2)
    bounds = np.arange(0, 61, 4)
    levels = rng.integers(3, size=(60, 2))
    labels = rng.integers(2, size=60)

    def objective(crf):
        chains = [
            (enumerate_labellings(crf, levels[start:end]), tuple(labels[start:end]))
            for start, end in pairwise(bounds)
        ]
        log_likelihood = sum(
            np.log(weights[true_labels] / sum(weights.values()))
            for weights, true_labels in chains
        )
        return (
            log_likelihood - ((crf.weights**2).sum() + (crf.transitions**2).sum()) / 2
        )

    fitted_crf = LinearChainCRF.fit(
        levels, bounds, labels, level_count=3, penalty=1.0, steps=200
    )
    for _ in range(20):
        perturbed_crf = LinearChainCRF(
            *(
                params + rng.normal(0, 0.002, params.shape)
                for params in (fitted_crf.weights, fitted_crf.transitions)
            )
        )
        assert objective(perturbed_crf) < objective(fitted_crf)


def test_long_sequence_with_extreme_log_odds_does_not_overflow():
    log_odds = np.tile([900.0, -900.0, 0.0], 100_000)
    actual = forward_backward(log_odds, 8 * np.eye(2), np.array([0, len(log_odds)]))
    assert np.allclose(
        actual.marginals[:-1], np.tile([1, 0, 0.5], 100_000)[:-1]
    ) and np.isfinite(actual.log_normaliser)


def test_line_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS for _ in range(2)] + [
        "a b c",
        "a b c",
        "c c",
    ]
    unbatched_levels = np.concatenate(
        [LineFeatures.of(pa.array([text])).levels for text in texts]
    )
    assert (
        np.array_equal(
            LineFeatures.of(pa.array(["cut off", *texts])[1:]).levels, unbatched_levels
        )
        and unbatched_levels.max() < LEVELS
    )


def lines(rng, count, is_clean):
    """Generate lines of synthetic prose, corrupting them unless ``is_clean`` is true."""
    transform = (
        str
        if is_clean
        else rng.choice([str.upper, lambda line: line.replace(" ", "$$$ ")])
    )
    return [
        transform(generate_text(rng, rng.randint(8, 40)).capitalize() + ".")
        for _ in range(count)
    ]


def create_labelled_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), given=pa.int32()).selectExpr(
        "doc_id", "given AS label"
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(400)]
    return (
        with_edge_case_rows(
            "\n".join(lines(rng, rng.randint(1, 8), label)) for _, label in labels
        ),
        labels,
    )


def test_lines_are_classified_and_document_score_is_length_weighted(spark, corpus):
    (rows, labels), rng = corpus, random.Random(2)
    edge_case_labels = [(None, 1), (400, 0), (401, None), (402, 7), (5, 0), (9999, 1)]
    crf = fit_line_classifier(
        documents(spark, rows), create_labelled_df(spark, labels + edge_case_labels)
    )
    mixed_text = "\n".join(
        lines(rng, 6, True) + lines(rng, 3, False) + lines(rng, 5, True)
    )
    input_rows = [*rows, (-1, mixed_text), (-2, "short\n" * 200_000)]
    scored_df = score_documents(documents(spark, input_rows), crf)
    assert "Exchange" not in get_executed_plan(scored_df)
    scores_by_text = {}
    for (doc_id, text), (scored_id, score, line_scores) in zip(
        input_rows, collect_rows(scored_df), strict=True
    ):
        weights = [len(line) + 1 for line in (text or "").split("\n")]
        assert (
            scored_id == doc_id
            and 0 <= score <= 1
            and score == pytest.approx(np.average(line_scores, weights=weights))
        )
        assert scores_by_text.setdefault(text or "", (score, line_scores))[0] == score
    assert [line_score > 0.5 for line_score in scores_by_text[mixed_text][1]] == [
        True
    ] * 6 + [False] * 3 + [True] * 5


@pytest.mark.parametrize(
    ("bound", "least", "most"),
    [({"most_lines": 100}, 93, 100), ({"most_documents": 5}, 5, 40)],
)
def test_training_sample_respects_size_limits(
    spark, corpus, monkeypatch, bound, least, most
):
    monkeypatch.setattr(LinearChainCRF, "fit", lambda levels, *_: len(levels))
    assert (
        least
        <= fit_line_classifier(
            documents(spark, corpus[0]), create_labelled_df(spark, corpus[1]), **bound
        )
        <= most
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "a\nb")]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    crf = fit_line_classifier(documents(spark, rows), create_labelled_df(spark, []))
    assert collect_rows(score_documents(documents(spark, rows), crf), "score") == [
        (0.5,)
    ] * len(rows)


def test_per_class_recall_is_high_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.quality_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id", "left"
    )
    rows = collect_rows(
        scored_df, "doc_id", "held_out", "score", "predicted", "quality"
    )
    assert len(rows) == read_corpus_table(spark, data_dir, "documents").count()
    assert all(
        row[1] == (zlib.crc32(str(row[0]).encode()) % 4 == 2)
        and row[3] == (row[2] >= 0.7)
        for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean([row[3] == label for row in rows if row[1] and row[4] == label])
            >= 0.95
        )


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_corpus_table(spark, data_dir, "labels")
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    texts_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        *(
            collect_rows(queries.quality_scores(spark, path))
            for path in (str(tmp_path), data_dir)
        )
    )
