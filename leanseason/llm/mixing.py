"""Mix sources to target weights using pivotal rounding (Deville and Tillé, 1998).

Sampling a source at 1.4 times its word count takes each document once, and again with probability 0.4. Sampling the
extra copies independently would miss the target by many documents. Instead, pairs of documents randomly redistribute
their fractional copies, preserving each expected value and their total word count, so that one becomes 0 or 1. The
other is carried up an aggregation tree with bounded fan-in. Only the final fraction of each source is rounded.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from leanseason.llm.buffers import mix64
from leanseason.llm.columns import constant_array, words
from leanseason.operators.execution import checkpointed, checkpoint_with_metric
from leanseason.operators.groups import join_groups
from leanseason.operators.ranking import with_preceding_total

# Approximate number of documents per tree leaf, and maximum number of children per internal node.
FAN_IN = 2048

# Heavily duplicated rows are expanded in blocks of this many copies to spread the work across tasks.
BLOCK_ROWS = 4096


def document_sizes(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``digest`` and ``size`` in words (0 for null text), checkpointed."""
    size = F.size(words("text")).cast("long").alias("size")
    return checkpointed(
        documents.select(
            col("doc_id").cast("long"), "source", _row_digest(documents), size
        )
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = sizes.select(
        "source", isnull("source").alias("unnamed"), lit(1).alias("one")
    ).distinct()
    ranked = with_preceding_total(
        checkpointed(sources), ["unnamed", "source"], "one", "rank"
    )
    return ranked.select(
        "source",
        constant_array(cycle, "double")[col("rank") % len(cycle)].alias("weight"),
    )


def source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float = 1.0, max_copies: float = 3.0
) -> DataFrame:
    """Allocate ``budget`` times the total word count by weight, returning ``source``, ``source_size`` and ``target``.

    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed by weight until
    no target exceeds its cap. A null source is treated like any other. Sources without a positive weight get a target
    of 0; multiple weights for the same source are summed.
    """
    entries = sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    weight = greatest(F.sum("weight").cast("double"), lit(0.0))
    totals = entries.groupBy("source").agg(
        F.sum("size").alias("source_size"), weight.alias("weight")
    )
    sources, total_words = checkpoint_with_metric(
        totals.filter("source_size IS NOT NULL"), F.sum("source_size")
    )
    cap = col("source_size") * float(max_copies)
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = (col("weight") > 0) & (cap <= words_per_weight * col("weight"))
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        words_per_weight = (
            budget * total_words - (capped_words or 0)
        ) / uncapped_weight
        prev_n_capped = n_capped
    return sources.select(
        "source",
        "source_size",
        least(cap, words_per_weight * col("weight")).alias("target"),
    )


def sample_copy_counts(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, fan_in: int = FAN_IN
) -> DataFrame:
    """Return each row of ``sizes`` with its source's ``source_size`` and ``target`` and a sampled ``copies`` count.

    The count is the source's ratio of target to size, rounded up or down, and each source's word count lands within
    half a document of its target. Documents are never split, however long, and those without words get no copies.
    Rows are rounded individually, even if their ids are null or duplicated. The sample depends only on the seed and
    the row contents, not on row order or partitioning. Empty input produces no rows.
    """
    # Wrap the source in a struct for a null-safe join key. Duplicate rows are rounded together by summing fractions.
    grouped = sizes.groupBy(
        struct("source").alias("origin"), "doc_id", "digest", col("size").alias("words")
    )
    distinct_docs, max_duplicates = checkpoint_with_metric(
        grouped.agg(count("*").alias("rows")), F.max("rows")
    )
    leaf_counts = distinct_docs.groupBy("origin").agg(
        ceil(count("*") / fan_in).alias("nodes")
    )
    sources = targets.select(
        struct("source").alias("origin"), "source_size", "target"
    ).join(leaf_counts, "origin")
    sample_hash = xxhash64(lit(seed), "digest")
    ratio = when(
        col("words") > 0, col("target") / col("source_size") * col("rows")
    ).otherwise(0.0)
    leaf_columns = {
        "draw": sample_hash,
        "node": pmod(sample_hash, "nodes"),
        "copies": ratio,
    }
    pending = join_groups(distinct_docs, sources, ["origin"]).withColumns(leaf_columns)

    resolved = None
    is_fractional = col("copies") != floor("copies")
    while True:
        rounded = pending.groupBy("origin", "node").applyInArrow(
            lambda node: _pivotal_round(node), _nullable_schema(pending)
        )
        level, n_fractional = checkpoint_with_metric(rounded, count_if(is_fractional))
        resolved = (
            level.filter(~is_fractional)
            if resolved is None
            else resolved.union(level.filter(~is_fractional))
        )
        if not n_fractional:
            break
        parent_columns = {
            "node": expr(f"node DIV {fan_in}"),
            "nodes": ceil(col("nodes") / fan_in),
        }
        pending = (
            level.filter(is_fractional)
            .withColumns(parent_columns)
            .withColumn("draw", xxhash64("draw"))
        )
    copies = expr(
        "bigint(copies) DIV rows + int(number < bigint(copies) % rows)"
    ).alias("copies")
    output_columns = (
        "doc_id",
        "origin.source",
        "digest",
        col("words").alias("size"),
        "source_size",
        "target",
    )
    return _replicate_rows(resolved, "rows", max_duplicates or 0).select(
        *output_columns, copies
    )


def repeat_documents(documents: DataFrame, copies: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each full row according to the counts from :func:`sample_copy_counts`.

    ``documents`` must have the same rows and columns that were sized. Rows are deduplicated before the shuffle.
    """
    # Flat, non-null join keys let the join reuse the preceding shuffle. The digest distinguishes a null id from 0.
    join_keys = ["id", "digest"]
    doc_id = coalesce(col("doc_id").cast("long"), lit(0)).alias("id")
    sampled = (
        copies.filter("copies > 0")
        .groupBy(doc_id, "digest")
        .agg(F.sum("copies").alias("copies"))
    )
    totals, max_copies = checkpoint_with_metric(sampled, F.max("copies"))
    rows = documents.select(
        doc_id, _row_digest(documents), struct("*").alias("row")
    ).dropDuplicates(join_keys)
    return _replicate_rows(
        rows.join(totals.hint("merge"), join_keys), "copies", max_copies or 0
    ).select("row.*")


def _row_digest(documents: DataFrame) -> Column:
    """Hash all columns of a row. Non-text columns are cast to a string so that maps can be hashed too."""
    return xxhash64(
        "text", isnull("text"), struct("*").dropFields("text").cast("string")
    ).alias("digest")


def _replicate_rows(rows: DataFrame, count_col: str, max_count: int) -> DataFrame:
    """Repeat each row ``count_col`` times (from 1 to ``max_count``), adding a zero-based copy ``number``.

    Only rows with more than ``BLOCK_ROWS`` copies are shuffled, in blocks, to avoid skew.
    """
    blocks = rows.withColumn(
        "first", explode(sequence(lit(0), col(count_col) - 1, lit(BLOCK_ROWS)))
    )
    if max_count > BLOCK_ROWS:
        is_skewed = col(count_col) > BLOCK_ROWS
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        blocks = blocks.filter(~is_skewed).union(
            blocks.filter(is_skewed).repartition(n_partitions, "first", count_col)
        )
    return blocks.withColumn(
        "number",
        explode(sequence("first", least(col("first") + BLOCK_ROWS, count_col) - 1)),
    )


def _nullable_schema(rows: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)


def _pivotal_round(node: pa.Table) -> pa.Table:
    """Round a tree node's copy counts, leaving at most one fractional count, or none at a source's root.

    Documents are processed longest first so that the remaining fraction belongs to a short one.
    """
    node = node.sort_by([("words", "descending"), ("draw", "ascending")])
    random_values = (mix64(node["draw"].to_numpy().view(np.uint64)) >> 11) / 2.0**53
    integer_parts, fractions = np.divmod(node["copies"].to_numpy(), 1.0)
    fractions = pivot(fractions, node["words"].to_numpy(), random_values)
    copies = integer_parts + (
        np.rint(fractions) if node["nodes"][0].as_py() == 1 else fractions
    )
    return node.set_column(
        node.column_names.index("copies"), "copies", pa.array(copies)
    )


def pivot(
    fractions: np.ndarray, sizes: np.ndarray, random_values: np.ndarray
) -> np.ndarray:
    """Round all but one fraction to 0 or 1, preserving the sum of ``fractions * sizes`` and each expected value.

    ``random_values`` must be independent and uniform between 0 and 1. A fraction whose size is 0 must be 0.
    """
    masses = (fractions * sizes).tolist()
    limits = sizes.tolist()
    carry = None
    for current in np.flatnonzero(fractions).tolist():
        if carry is None:
            carry = current
            continue
        total = masses[carry] + masses[current]
        max_mass = min(limits[carry], total)
        min_mass = max(total - limits[current], 0.0)
        carry_wins = (
            random_values[current] * (max_mass - min_mass) < masses[carry] - min_mass
        )
        winner, loser = (carry, current) if carry_wins else (current, carry)
        masses[winner] = min(limits[winner], total)
        masses[loser] = min(total - masses[winner], limits[loser])
        carry = next((i for i in (winner, loser) if 0 < masses[i] < limits[i]), None)
    return np.array(masses) / np.maximum(sizes, 1)
