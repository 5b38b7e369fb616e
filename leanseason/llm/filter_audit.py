"""Measure what each filter removes under every filter order, and attribute the removals to individual filters.

Each document is reduced to a *pattern*, a bitmask of the filters it fails, so the texts are scanned once and only the
count per pattern is kept. A filter order is a path through the subset lattice, and the effect of a step depends only
on its *edge*: the set of filters already applied and the next filter. A forward pass counts the paths into each subset
and a backward pass counts the paths out of it. Their product is the number of orders that use an edge, so a filter's
Shapley value is a weighted sum over edges and no order has to be executed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    size,
    when,
)

from leanseason.llm.columns import constant_array, or_empty, text_digest, words
from leanseason.operators.execution import checkpointed
from leanseason.operators.groups import join_salted

# Sentinel used in place of a condition: a row fails if a row with a smaller id has the same text.
DUPLICATE_FILTER = "later copy"

# The lattice of n filters has n * 2 ** (n - 1) edges, and their permutations have n * n! steps in total.
MAX_FILTERS = 12
MAX_ORDERED_FILTERS = 8


@dataclass(frozen=True)
class FailurePatterns:
    """Document ``counts`` per ``part`` and ``pattern``, both in total and for each of the ``classes``.

    Bit i of a pattern corresponds to ``filters[i]``.
    """

    counts: DataFrame
    filters: tuple[str, ...]
    classes: tuple[str, ...]


def too_few_words(min_words: int) -> Column:
    return size(words("text")) < min_words


def too_few_distinct_words(min_percent: int) -> Column:
    distinct_count = size(array_distinct(words("text")))
    word_count = size(words("text"))
    return distinct_count.cast("long") * 100 < word_count.cast("long") * min_percent


def too_many_capitals(max_percent: int) -> Column:
    length = F.length(or_empty("text")).cast("long")
    return (
        length - F.length(regexp_replace(or_empty("text"), "[A-Z]+", ""))
    ) * 100 > length * max_percent


def has_match(pattern: str) -> Column:
    return or_empty("text").rlike(pattern)


def count_failure_patterns(
    documents: DataFrame,
    filters: Mapping[str, Column | str],
    part_col: str,
    labels: DataFrame | None = None,
) -> FailurePatterns:
    """Evaluate all filters and count the failure patterns per value of ``part_col``.

    Each filter is a failure condition or ``DUPLICATE_FILTER``. Every column of ``labels`` except ``doc_id`` defines a
    class, and a document belongs to it if the column is true in any of its rows. A null text or part is treated as
    empty, and a null condition is not a failure. Texts are never truncated. Duplicates are detected across all parts,
    independently of the other filters. Repeated rows count as separate documents. Rows tied for a text's smallest id
    are not flagged as duplicates, and rows with a null id are excluded from duplicate detection. Columns that no
    filter references are ignored. Empty input returns no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"An audit takes from 1 to {MAX_FILTERS} filters.")
    filter_bits = {1 << i: condition for i, condition in enumerate(filters.values())}
    failure_bits = (
        when(condition, bit).otherwise(0)
        for bit, condition in filter_bits.items()
        if condition is not DUPLICATE_FILTER
    )
    doc_patterns = documents.select(
        col("doc_id").cast("long"),
        text_digest("text").alias("digest"),
        coalesce(col(part_col).cast("string"), lit("")).alias("part"),
        sum(failure_bits, lit(0)).alias("pattern"),
    )
    rows = checkpointed(
        doc_patterns.groupBy(*doc_patterns.columns).agg(count("*").alias("documents"))
    )
    # Heavily duplicated texts are partially aggregated before this shuffle, and spread by id in the join below.
    originals = rows.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(True).alias("is_original")
    )

    classes = (
        tuple(name for name in labels.columns if name != "doc_id")
        if labels is not None
        else ()
    )
    if classes:
        memberships = array(*(bool_or(name) for name in classes)).alias("memberships")
        doc_labels = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
            memberships
        )
        rows = join_salted(rows, doc_labels, ["doc_id"], "left")
    if duplicate_mask := sum(
        bit for bit, condition in filter_bits.items() if condition is DUPLICATE_FILTER
    ):
        is_duplicate = isnotnull("doc_id") & isnull("is_original")
        pattern = col("pattern") + when(is_duplicate, duplicate_mask).otherwise(0)
        rows = rows.join(
            originals.hint("merge"), ["digest", "doc_id"], "left"
        ).withColumn("pattern", pattern)
    class_counts = (
        _total("documents", col("memberships")[i]) for i in range(len(classes))
    )
    aggregations = F.sum("documents").alias("documents"), array(*class_counts).cast(
        "array<long>"
    ).alias("members")
    return FailurePatterns(
        checkpointed(rows.groupBy("part", "pattern").agg(*aggregations)),
        tuple(filters),
        classes,
    )


def edge_effects(patterns: FailurePatterns) -> DataFrame:
    """Compute metrics per part and lattice edge: a set of ``applied`` filters and the next ``filter``.

    ``orders`` counts the filter orders that use the edge. Documents are ``kept`` after the step, ``removed`` by it, or
    ``redundant`` if they fail its filter but were already removed. ``<class>_lost`` counts the removed documents of a
    class. Two columns are constant across a filter's edges: ``unique_fails``, the documents that fail only this
    filter, and ``shapley``, its removals summed over all orders.
    """
    edges = constant_array(
        _edges(len(patterns.filters)), "struct<applied: int, next: int, orders: long>"
    )
    fails = expr("getbit(pattern, next) = 1")
    already_removed = expr("(pattern & applied) <> 0")
    effects = (
        patterns.counts.select("*", inline(edges))
        .groupBy("part", "applied", "next", "orders")
        .agg(
            _total("documents", ~fails & ~already_removed).alias("kept"),
            _total("documents", fails & ~already_removed).alias("removed"),
            _total("documents", fails & already_removed).alias("redundant"),
            _total("documents", fails & (bit_count("pattern") == 1)).alias(
                "unique_fails"
            ),
            *(
                _total(f"members[{i}]", fails & ~already_removed).alias(f"{name}_lost")
                for i, name in enumerate(patterns.classes)
            ),
        )
    )
    shapley = F.sum(col("orders") * col("removed")).over(
        Window.partitionBy("part", "next")
    )
    filter_names = constant_array(patterns.filters, "string")
    return effects.withColumns(
        {"shapley": shapley, "filter": filter_names[col("next")]}
    )


def filter_order_effects(patterns: FailurePatterns, separator: str = "") -> DataFrame:
    """Return :func:`edge_effects` per part, ``filter_order`` and 1-based ``step``, including zero counts."""
    if len(patterns.filters) > MAX_ORDERED_FILTERS:
        raise ValueError(
            f"Orders are listed for up to {MAX_ORDERED_FILTERS} filters; use edge_effects for more."
        )
    effects = edge_effects(patterns)
    full_mask = (1 << len(patterns.filters)) - 1
    orders_by_subset = [
        _subset_permutations(subset, patterns.filters)
        for subset in range(full_mask + 1)
    ]
    paths = constant_array(orders_by_subset, "array<array<string>>")
    with_prefix = effects.withColumn("before", explode(paths[col("applied")]))
    steps = with_prefix.withColumn(
        "after", explode(paths[expr(f"{full_mask} - applied - shiftleft(1, next)")])
    )
    order = concat_ws(separator, "before", "filter", "after").alias("filter_order")
    metric_cols = effects.drop("part", "applied", "next", "orders").columns
    return steps.select("part", order, (size("before") + 1).alias("step"), *metric_cols)


def _edges(num_filters: int) -> list[dict[str, int]]:
    """Return the lattice edges, each with the number of paths from the empty set to the full set that use it."""
    subsets = range(1 << num_filters)
    edges = [
        (subset, i)
        for subset in subsets
        for i in range(num_filters)
        if not subset >> i & 1
    ]
    paths_to = [0] * len(subsets)
    paths_from = [0] * len(subsets)
    paths_to[0] = paths_from[-1] = 1
    for subset, i in edges:
        paths_to[subset | 1 << i] += paths_to[subset]
    for subset, i in reversed(edges):
        paths_from[subset] += paths_from[subset | 1 << i]
    return [
        {
            "applied": subset,
            "next": i,
            "orders": paths_to[subset] * paths_from[subset | 1 << i],
        }
        for subset, i in edges
    ]


def _subset_permutations(subset: int, filters: Sequence[str]) -> list[tuple[str, ...]]:
    return list(permutations(name for i, name in enumerate(filters) if subset >> i & 1))


def _total(count_expr: str, condition: Column) -> Column:
    return F.sum(when(condition, expr(count_expr)).otherwise(0))
