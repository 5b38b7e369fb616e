"""Vocabulary divergence between the sources of each language, and the most distinctive terms of each source.

A *term* is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A *group* is a (language, source)
pair. For each of the V terms in its language's vocabulary, a group with N total occurrences has a *share*, the smoothed
relative frequency ``1 + floor(SCALE * (count + 1) / (N + V))``. Language-wide shares are defined the same way. The
*divergence* of share p from share q is the chi-square term ``floor((p - q) ** 2 / q)``. All arithmetic is exact.

Each language's group-by-term matrix is sparse. It is partitioned into tiles, each covering a *band* of groups and a
*strip* of terms, and each tile is stored as a quadtree. All zero cells in a row have the same share, so divergence
against an all-zero quadrant is computed from a histogram of shares, without visiting the cells. Leaves are compared
only where two groups both contain a term, in a single joint traversal for all pairs of groups in two bands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from leanseason.llm.buffers import extract_byte_runs, slice_batches, whole
from leanseason.llm.columns import or_empty
from leanseason.llm.quadtree import Quadtree
from leanseason.operators.execution import checkpointed
from leanseason.operators.groups import join_groups

SCALE = 1_000_000_000

# Each task holds two tiles of at most BAND_GROUPS groups and about STRIP_TERMS terms.
BAND_GROUPS = 32
STRIP_TERMS = 8192

_GROUP_KEYS = ["lang", "source"]
_TASK_KEYS = ["lang", "strip", "upper_band", "lower_band"]
_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class TermMatrix:
    """A sparse term matrix: non-zero ``cells`` with their ``share``, and all ``groups``, indexed by ``row`` per language."""

    cells: DataFrame
    groups: DataFrame


def count_terms(documents: DataFrame, min_doc_freq: int = 3) -> TermMatrix:
    """Count the terms that occur in at least ``min_doc_freq`` documents of their ``lang``, without truncating texts.

    A null ``text``, ``lang`` or ``source`` is treated as empty. Duplicate rows count as separate documents, and other
    columns are ignored. Groups with no vocabulary terms are still included. Empty input produces no groups.
    """
    texts = documents.select(
        *(or_empty(name).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    partials = texts.mapInArrow(
        _term_counts,
        "lang string, source string, term string, count long, documents long",
    )
    counts = partials.groupBy(*_GROUP_KEYS, "term").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )
    # Each term now has only one row per source, so frequent terms do not skew the window partitions.
    term_window = Window.partitionBy("lang", "term")
    lang_window = Window.partitionBy("lang")
    totals = counts.withColumns(
        {
            "lang_count": F.sum("count").over(term_window),
            "documents": F.sum("documents").over(term_window),
        }
    )
    is_first_source = (col("source") == F.min("source").over(term_window)).alias(
        "leads"
    )
    vocab_counts = checkpointed(
        totals.select("*", is_first_source).filter(col("documents") >= min_doc_freq)
    )

    entries = vocab_counts.select(*_GROUP_KEYS, "count", "leads").union(
        texts.select(*_GROUP_KEYS, lit(0), lit(False))
    )
    group_totals = entries.groupBy(*_GROUP_KEYS).agg(
        F.sum("count").alias("total"), count_if("leads").alias("led")
    )
    indexed_groups = group_totals.select(
        *_GROUP_KEYS,
        "total",
        F.sum("total").over(lang_window).alias("lang_total"),
        F.sum("led").over(lang_window).alias("terms"),
        (row_number().over(lang_window.orderBy(desc("total"), "source")) - 1).alias(
            "row"
        ),
        F.count("*").over(lang_window).alias("rows"),
    )
    groups = checkpointed(indexed_groups.withColumn("zero_share", _share("0", "total")))
    share_cols = {
        "share": _share("count", "total"),
        "lang_share": _share("lang_count", "lang_total"),
    }
    return TermMatrix(
        join_groups(vocab_counts, groups, _GROUP_KEYS).withColumns(share_cols), groups
    )


def source_divergences(
    matrix: TermMatrix, band_groups: int = BAND_GROUPS, strip_terms: int = STRIP_TERMS
) -> DataFrame:
    """Return each group's ``divergence`` from every ``other`` source of its language, summed over the vocabulary.

    The divergence is 0 if the vocabulary is empty. ``rank`` 1 is the most divergent; ties are broken by code point.
    """
    band = floor(col("row") / band_groups)
    num_strips = greatest(ceil(col("terms") / strip_terms), lit(1))

    def explode_band_pairs(df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn(
            "faced", explode(sequence(lit(0), floor((col("rows") - 1) / band_groups)))
        )
        return exploded_df.withColumns(
            {"upper_band": least(band, "faced"), "lower_band": greatest(band, "faced")}
        )

    cells = explode_band_pairs(
        matrix.cells.withColumn("strip", pmod(xxhash64("term"), num_strips))
    )
    groups = explode_band_pairs(
        matrix.groups.withColumn("strip", explode(sequence(lit(0), num_strips - 1)))
    )
    tiles = cells.select(*_TASK_KEYS, "row", "term", "share").groupBy(*_TASK_KEYS)
    cogrouped = tiles.cogroup(
        groups.select(*_TASK_KEYS, "row", "source", "zero_share", "terms").groupBy(
            *_TASK_KEYS
        )
    )
    schema = "lang string, source string, other string, divergence long"
    partials = cogrouped.applyInArrow(
        lambda cells, groups: _tile_divergences(cells, groups, band_groups), schema
    )
    return _with_rank(
        partials.groupBy(*_GROUP_KEYS, "other").agg(
            F.sum("divergence").alias("divergence")
        ),
        "other",
    )


def top_distinctive_terms(matrix: TermMatrix, top: int = 200) -> DataFrame:
    """Return each group's ``top`` terms whose share exceeds the language's, with their ``divergence`` and ``rank``.

    Only terms that occur in the group qualify, and ties are broken by code point. Spark applies the limit within each
    task before the shuffle.
    """
    divergence = expr(
        "(share - lang_share) * (share - lang_share) DIV lang_share"
    ).alias("divergence")
    overrepresented_terms = matrix.cells.filter("share > lang_share").select(
        *_GROUP_KEYS, "term", divergence
    )
    return _with_rank(overrepresented_terms, "term").filter(col("rank") <= top)


def _share(count: str, total: str) -> Column:
    """Compute the smoothed share. The product is a decimal because it overflows 64 bits at nine billion occurrences."""
    return expr(
        f"1 + (CAST({count} + 1 AS DECIMAL(20, 0)) * {SCALE}) DIV greatest({total} + terms, 1)"
    )


def _with_rank(df: DataFrame, tiebreaker_col: str) -> DataFrame:
    window = Window.partitionBy(*_GROUP_KEYS).orderBy(
        desc("divergence"), tiebreaker_col
    )
    return df.withColumn("rank", row_number().over(window))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term frequencies and document frequencies by group for each batch slice."""
    for batch in slice_batches(batches, "text"):
        terms, text_indices = extract_byte_runs(
            pc.ascii_lower(batch["text"]), _IS_TERM_BYTE
        )
        encoded = terms.dictionary_encode()
        lang, source = (
            batch[name].dictionary_encode().indices.to_numpy().astype(np.int64)
            for name in _GROUP_KEYS
        )
        _, first_rows, group_ids = np.unique(
            lang << 32 | source, return_index=True, return_inverse=True
        )
        doc_terms, occurrences = np.unique(
            text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        group_terms, cell_ids = np.unique(
            group_ids[doc_terms >> 32] << 32 | doc_terms & 0xFFFFFFFF,
            return_inverse=True,
        )
        columns = {
            name: batch[name].take(first_rows[group_terms >> 32])
            for name in _GROUP_KEYS
        }
        counts = {
            "count": np.bincount(cell_ids, occurrences).astype(np.int64),
            "documents": np.bincount(cell_ids),
        }
        yield pa.record_batch(
            columns
            | {"term": encoded.dictionary.take(group_terms & 0xFFFFFFFF)}
            | counts
        )


def _tile_divergences(cells: pa.Table, groups: pa.Table, band_groups: int) -> pa.Table:
    """Compute one strip's contribution to the divergences between the groups of two bands, in both directions."""
    groups, task = groups.sort_by("row"), groups.slice(0, 1).to_pylist()[0]
    (bands, rows), shares = (
        np.divmod(cells["row"].to_numpy(), band_groups),
        cells["share"].to_numpy(),
    )
    columns = _clustered_columns(whole(cells["term"]), rows)
    side_length = max(band_groups, int(columns.max(initial=0)) + 1)
    trees, members = {}, {}
    for band in {task["upper_band"], task["lower_band"]}:
        in_band = bands == band
        trees[band] = Quadtree.of(
            rows[in_band], columns[in_band], shares[in_band], side_length
        )
        members[band] = groups.filter(groups["row"].to_numpy() // band_groups == band)

    def compare_bands(band: int, other_band: int) -> pa.Table:
        zero_shares, other_zero_shares = (
            members[band_id]["zero_share"].to_numpy() for band_id in (band, other_band)
        )
        totals = _divergence_over_zero_baseline(
            trees[band], zero_shares, trees[other_band], other_zero_shares
        )
        if task["strip"] == 0:
            totals += task["terms"] * _chi_square_term(
                zero_shares[:, None], other_zero_shares
            )
        row, other_row = np.nonzero(
            members[band]["row"].to_numpy()[:, None]
            != members[other_band]["row"].to_numpy()
        )
        pairs = (
            members[band]
            .select(_GROUP_KEYS)
            .take(row)
            .append_column("other", members[other_band]["source"].take(other_row))
        )
        return pairs.append_column("divergence", pa.array(totals[row, other_row]))

    band_pairs = {
        (task["upper_band"], task["lower_band"]),
        (task["lower_band"], task["upper_band"]),
    }
    return pa.concat_tables(compare_bands(*band_pair) for band_pair in band_pairs)


def _clustered_columns(terms: pa.Array, rows: np.ndarray) -> np.ndarray:
    """Return each cell's column index, clustering terms that occur in the same rows to enlarge all-zero quadrants."""
    encoded = terms.dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    row_bitmasks = np.zeros(len(encoded.dictionary), np.int64)
    np.bitwise_or.at(row_bitmasks, term_ids, np.int64(1) << rows % 63)
    return np.argsort(np.argsort(row_bitmasks))[term_ids]


def _divergence_over_zero_baseline(
    tree: Quadtree,
    zero_shares: np.ndarray,
    other: Quadtree,
    other_zero_shares: np.ndarray,
) -> np.ndarray:
    """Return the divergence between two tiles for each pair of rows, minus the baseline for two all-zero tiles."""
    baseline = _chi_square_term(zero_shares[:, None], other_zero_shares)
    excess = np.zeros_like(baseline)
    row, share, cell_counts = _histogram(tree)
    np.add.at(
        excess,
        row,
        cell_counts * (_chi_square_term(share, other_zero_shares) - baseline[row]),
    )
    row, share, cell_counts = _histogram(other)
    np.add.at(
        excess.T,
        row,
        cell_counts * (_chi_square_term(zero_shares, share) - baseline.T[row]),
    )
    # The sums above pair every non-zero cell with a zero cell. Correct the pairs in which both cells are non-zero.
    for leaves, other_leaves in tree.meetings(other):
        row = tree.rows[leaves]
        other_row = other.rows[other_leaves]
        p = tree.values[leaves]
        q = other.values[other_leaves]
        pair = row * len(other_zero_shares) + other_row
        assumed = (
            _chi_square_term(p, other_zero_shares[other_row])
            + _chi_square_term(zero_shares[row], q)
            - baseline.ravel()[pair]
        )
        np.add.at(excess.ravel(), pair, _chi_square_term(p, q) - assumed)
    return excess


def _histogram(tree: Quadtree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, share and cell count of each distinct (row, share) pair. Shares and counts are column vectors."""
    pairs, cell_counts = np.unique(tree.rows << 32 | tree.values, return_counts=True)
    return pairs >> 32, (pairs & 0xFFFFFFFF)[:, None], cell_counts[:, None]


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q
