from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from leanseason.llm.filter_audit import (
    count_failure_patterns,
    edge_effects,
    filter_order_effects,
)
from leanseason.llm.settings import audited_filters
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    get_executed_plan,
    generate_text,
    table,
    with_edge_case_rows,
    split_words,
)


def run_audit(spark, rows, labels):
    documents_df = table(
        spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string()
    )
    conflicting_df = documents_df.withColumns(
        dict.fromkeys(("part", "pattern", "documents", "good"), lit("extra"))
    )
    labels_df = table(
        spark, labels, doc_id=pa.int64(), good=pa.bool_(), toxic=pa.bool_()
    )
    return filter_order_effects(
        count_failure_patterns(
            conflicting_df,
            audited_filters(),
            "lang",
            labels_df.select("doc_id", "good", "toxic"),
        )
    )


def failures(doc_id, text, rows) -> set[str]:
    words = split_words(text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in rows
        if (other_text or "") == text and other_id is not None
    ]
    failed = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {name for name in failed if failed[name]}


def brute_force_audit(rows, labels) -> list[tuple]:
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[position] and label[0] is not None}
        for position in (1, 2)
    )
    steps, shapley = [], Counter()
    for partition in {lang or "" for *_, lang in rows}:
        docs = [
            (doc_id, failures(doc_id, text or "", rows))
            for doc_id, text, lang in rows
            if (lang or "") == partition
        ]
        for order in permutations("ABCDE"):
            remaining = docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    document for document in remaining if name not in document[1]
                ]
                total_failures = sum(name in failed for _, failed in docs)
                exclusive_failures = sum(failed == {name} for _, failed in docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    total_failures - len(removed),
                    exclusive_failures,
                    *removed_by_label,
                )
                steps.append((partition, "".join(order), step, *counts, name))
                shapley[partition, name] += len(removed)
    return [(*step[:-1], shapley[step[0], step[-1]], step[-1]) for step in steps]


def test_lattice_matches_brute_force_for_every_filter_order(spark):
    rng = random.Random(1)
    mutations = [str, str, str.upper, "{0} {0}".format, "{} #".format]
    texts = [
        rng.choice(mutations)(
            rng.choice(mutations)(generate_text(rng, rng.randint(60, 140)))
        )
        for _ in range(120)
    ]
    # Boundary cases at and just past each threshold.
    texts += [
        " ".join(str(n % num_distinct) for n in range(num_words))
        for num_words, num_distinct in ((99, 99), (100, 80), (100, 79))
    ]
    texts += [
        "A" + "😀" * 9,
        "A" + "😀" * 8,
        *rng.choices(texts, k=40),
        *[texts[0]] * 60,
    ]
    rows = [
        (*row, rng.choice(["en", "fr", "", None])) for row in with_edge_case_rows(texts)
    ]
    labelled_ids = None, 9999, *rng.choices(range(230), k=200)
    labels = [
        (doc_id, *rng.choices([True, False, None], k=2)) for doc_id in labelled_ids
    ]
    result_df = run_audit(spark, rows, labels)
    assert_same_rows(collect_rows(result_df), brute_force_audit(rows, labels))
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", None)]])
def test_handles_corpora_without_words_or_labels(spark, rows):
    assert_same_rows(
        collect_rows(run_audit(spark, rows, [])), brute_force_audit(rows, [])
    )


def test_computes_shapley_values_with_too_many_filter_orders_to_enumerate(spark):
    divisors = range(2, 12)
    input_df = spark.range(1, 500).selectExpr(
        "id AS doc_id", "'' AS text", "1 AS shard"
    )
    patterns = count_failure_patterns(
        input_df, {str(d): col("doc_id") % d == 0 for d in divisors}, "shard"
    )
    # Among the filters a document fails, each comes first in an equal fraction of the permutations.
    expected = {
        str(d): sum(
            math.factorial(10) // sum(n % other == 0 for other in divisors)
            for n in range(d, 500, d)
        )
        for d in divisors
    }
    assert dict(collect_rows(edge_effects(patterns), "filter", "shapley")) == expected
    with pytest.raises(ValueError, match="edge_effects"):
        filter_order_effects(patterns)
