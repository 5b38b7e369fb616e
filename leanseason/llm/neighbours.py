"""Approximate maximum inner product search using an inverted file (IVF) index and an adaptive dimension scan.

*Vectors* are DataFrames with an integer ``vec_id`` and an ``embedding``. A row is ignored if its id or embedding is
null, or if the embedding is all zeros or has a null or non-finite component. Shorter embeddings are zero-padded. Those
over twice the median length are indexed and searched by their leading components, but scored on all components.

The inverted lists are concatenated and split into equal-sized *shards*, so a skewed list spreads over many tasks while
small lists share one. Queries are shuffled in blocks to the shards of the lists they probe, in two passes: first their
top-ranked lists, then the rest, where the scores from the first pass allow most candidates to be pruned early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    col,
    collect_list,
    desc,
    exists,
    explode,
    expr,
    flatten,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from leanseason.llm.buffers import (
    offsets_from_sizes,
    cache_per_worker,
    run_offsets,
    whole,
)
from leanseason.llm.columns import constant_array
from leanseason.llm.dimension_scan import (
    ROUNDING_TOLERANCE,
    DimensionScan,
    normalise_vectors,
)
from leanseason.operators.execution import checkpointed
from leanseason.operators.groups import join_groups

SHARD_VECTORS = 8192
BLOCK_QUERIES = 16384

# Minimum number of training vectors per centroid.
VECTORS_PER_CENTRE = 8

# Fraction of a query's probed lists that is searched in the first pass.
FIRST_SHARE = 1 / 8

# Maximum number of queries or vectors along either axis of a matrix within a task.
STEP = 512
SCORES = "query_id long, vec_id long, list int, score double"


@dataclass(frozen=True)
class IvfCentroids:
    """Centroids of the inverted lists: the coarse ``cells``, with split cells replaced by sub-centroids in ``parts``.

    They are fitted on vectors augmented with one extra component to a common norm, ``reach``, which reduces maximum
    inner product search to nearest neighbour search (Bachrach et al., 2014).
    """

    cells: np.ndarray
    reach: float
    parts: Mapping[int, np.ndarray] = field(default_factory=dict)

    @cached_property
    def centres(self) -> np.ndarray:
        return np.vstack(
            [self.parts.get(cell, centroid) for cell, centroid in enumerate(self.cells)]
        )

    @classmethod
    def fit(cls, sample: np.ndarray, count: int) -> IvfCentroids:
        max_norm = float(normalise_vectors(sample)[1].max()) or 1.0
        return cls(_k_means(_augment_vectors(sample, max_norm), count), max_norm)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        points = _augment_vectors(vectors, self.reach)
        cells = _nearest_centroids(points, self.cells)
        list_ids = offsets_from_sizes(
            [len(self.parts.get(cell, [None])) for cell in range(len(self.cells))]
        )[cells]
        for cell in self.parts.keys() & cells.tolist():
            list_ids[cells == cell] += _nearest_centroids(
                points[cells == cell], self.parts[cell]
            )
        return list_ids.astype(np.int32)

    def by_promise(self, queries: np.ndarray) -> np.ndarray:
        """Return all list ids for each query, sorted by descending mean inner product."""
        return np.argsort(
            -normalise_vectors(queries)[0] @ self.centres[:, :-1].T,
            axis=1,
            kind="stable",
        )


@dataclass(frozen=True)
class VectorIndex:
    """A checkpointed table of the valid vectors with their ``list`` ids, plus each list's centroid and start offset."""

    vectors: DataFrame
    lists: IvfCentroids
    bounds: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.lists.centres.shape[1] - 1


def build_index(vectors: DataFrame, sample_values: int = 1 << 21) -> VectorIndex:
    """Assign each vector to one of about sqrt(n) lists, limiting training samples to ``sample_values`` components.

    The driver fits as many cells as its sample allows. Tasks then split the oversized cells.
    """
    valid = _filter_valid_vectors(vectors)
    # Collects only one row per distinct embedding length.
    lengths, frequencies = np.array(
        sorted(valid.groupBy(F.size("embedding")).count().collect()) or [(1, 0)]
    ).T
    count = int(frequencies.sum())
    median = lengths[np.searchsorted(frequencies.cumsum(), frequencies.sum() / 2)]
    dimensions = int(lengths[lengths <= 2 * median].max())
    sample_rows = max(sample_values // dimensions, VECTORS_PER_CENTRE)
    list_size = max(math.isqrt(count), 1)
    sample = (
        _to_matrix(
            _sample_vectors(valid, sample_rows).toArrow()["embedding"], dimensions
        )
        if count
        else np.ones((1, 1))
    )
    index = _populate_index(
        valid,
        IvfCentroids.fit(
            sample, max(min(list_size, len(sample) // VECTORS_PER_CENTRE), 1)
        ),
    )
    parts = np.minimum(
        np.diff(index.bounds) // max(list_size, VECTORS_PER_CENTRE),
        sample_rows // VECTORS_PER_CENTRE,
    )
    return (
        _populate_index(valid, _split_cells(index, parts, sample_rows))
        if parts.max() > 1
        else index
    )


def _populate_index(vectors: DataFrame, lists: IvfCentroids) -> VectorIndex:
    @arrow_udf("int")
    def assign_list(embeddings: pa.Array) -> pa.Array:
        return pa.array(lists.home(_to_matrix(embeddings, lists.cells.shape[1] - 1)))

    assigned = checkpointed(vectors.withColumn("list", assign_list("embedding")))
    sizes = np.zeros(len(lists.centres), np.int64)
    for list_id, size in assigned.groupBy("list").count().collect():
        sizes[list_id] = size
    return VectorIndex(assigned, lists, offsets_from_sizes(sizes))


def _split_cells(
    index: VectorIndex, parts: np.ndarray, sample_rows: int
) -> IvfCentroids:
    """Split each cell into at most ``parts[cell]`` sub-centroids, fitted on about ``sample_rows`` of its vectors."""
    dimensions = index.dimensions
    max_norm = index.lists.reach

    def fit_cell(sample: pa.Table) -> pa.Table:
        cell = sample["list"][0].as_py()
        points = _augment_vectors(
            _to_matrix(sample.sort_by("draw")["embedding"], dimensions), max_norm
        )
        return pa.table(
            {
                "cell": [cell],
                "centres": [_k_means(points, min(parts[cell], len(points))).tobytes()],
            }
        )

    rates = constant_array(
        (sample_rows * (parts > 1) / np.maximum(np.diff(index.bounds), 1)).tolist(),
        "double",
    )
    draw = shiftrightunsigned(xxhash64("embedding"), 11) / 2.0**53
    sampled = index.vectors.select("list", "embedding", draw.alias("draw")).filter(
        col("draw") < rates[col("list")]
    )
    fitted = (
        sampled.distinct()
        .groupBy("list")
        .applyInArrow(lambda rows: fit_cell(rows), "cell long, centres binary")
    )
    centroids = {
        cell: np.frombuffer(data, np.float32).reshape(-1, dimensions + 1)
        for cell, data in fitted.collect()
    }
    return replace(index.lists, parts=centroids)


def choose_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    trials: int = 256,
) -> int:
    """Estimate how many lists a query must probe to reach the target ``recall``, using ``trials`` sampled queries.

    Clustered vectors need only a few lists; unclustered vectors need most of them.
    """
    sample = (
        _sample_vectors(_prepare_queries(queries), trials).toArrow().sort_by("vec_id")
    )
    exact = _brute_force_search(index, sample, k).select("query_id", "list").toArrow()
    if not len(exact):
        return 1
    ranks = np.argsort(
        index.lists.by_promise(_to_matrix(sample["embedding"], index.dimensions)),
        axis=1,
    )
    hit_ranks = ranks[
        np.searchsorted(sample["vec_id"].to_numpy(), exact["query_id"].to_numpy()),
        exact["list"].to_numpy(),
    ]
    return int(np.quantile(hit_ranks, recall, method="higher")) + 1


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    block_dimensions: int = 16,
    significance: float = 0.005,
    effort: Sequence[Accumulator] = (),
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, one-based ``rank``, ``vec_id`` and exact ``score``.

    Ties go to the smaller id. A query never matches its own id, and probes extra lists until it has enough
    candidates; if fewer than ``k`` exist, all are returned. Indexed rows with duplicate ids are separate candidates;
    queries are deduplicated by id, keeping the smallest embedding. An empty index or query set produces no rows.

    The search is exact when all lists are probed and ``significance`` is 0. The two ``effort`` accumulators
    count the query-candidate pairs and the dimensions scanned for those pairs.
    """
    scan = DimensionScan.plan(index.dimensions, block_dimensions, significance, seed=0)

    def search_lists(routed: DataFrame) -> DataFrame:
        shard_vectors, shard_queries = assign_shards_and_blocks(
            index, routed.select("vec_id", "embedding", "lists", "known")
        )
        cogrouped = shard_vectors.groupBy("shard", "block").cogroup(
            shard_queries.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda shard, block: _search_shard(shard, block, scan, k, effort), SCORES
        )

    routed = route_queries(index, queries, k, probes)
    first_pass_columns = {
        "lists": expr("slice(lists, 1, first_lists)"),
        "known": array().cast("array<double>"),
    }
    first_pass = checkpointed(
        _top_k(search_lists(routed.withColumns(first_pass_columns)), k).drop("rank")
    )
    known_scores = first_pass.groupBy(col("query_id").alias("vec_id")).agg(
        collect_list("score").alias("known")
    )
    remaining_lists = expr("slice(lists, first_lists + 1, size(lists))")
    second_pass_queries = routed.withColumn("lists", remaining_lists).join(
        known_scores, "vec_id", "left"
    )
    return _top_k(first_pass.union(search_lists(second_pass_queries)), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def route_queries(
    index: VectorIndex, queries: DataFrame, k: int, probes: int
) -> DataFrame:
    """Return checkpointed queries with their top ``probes`` ``lists``, or more if those have too few candidates.

    Lists are ordered best first, and ``first_lists`` is the number to search in the first pass.
    """
    lists = index.lists
    list_sizes = np.diff(index.bounds)
    dimensions = index.dimensions

    def add_probe_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            order = lists.by_promise(_to_matrix(batch["embedding"], dimensions))
            sizes, ranks = list_sizes[order], np.arange(order.shape[1])
            needs_more = sizes.cumsum(axis=1) - sizes <= k
            probed, first_pass = (
                ((ranks < n) | needs_more) & (sizes > 0)
                for n in (probes, probes * FIRST_SHARE)
            )
            offsets = offsets_from_sizes(probed.sum(axis=1)).astype(np.int32)
            routed = batch.append_column(
                "lists",
                pa.ListArray.from_arrays(offsets, order[probed].astype(np.int32)),
            )
            yield routed.append_column(
                "first_lists", pa.array(first_pass.sum(axis=1), pa.int32())
            )

    queries = _prepare_queries(queries)
    schema = f"vec_id long, embedding {dict(queries.dtypes)['embedding']}, lists array<int>, first_lists int"
    return checkpointed(queries.mapInArrow(add_probe_lists, schema))


def assign_shards_and_blocks(
    index: VectorIndex, routed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the vectors and the routed queries, each exploded to one row per (``shard``, ``block``) cogroup key.

    A shard is replicated once per block of queries that probe it. Shards that no query probes are not shuffled.
    """
    count = int(index.bounds[-1])
    shard_size = math.ceil(count / math.ceil(count / SHARD_VECTORS)) if count else 1

    def get_offset(list_id: Column) -> Column:
        return constant_array(index.bounds.tolist(), "long")[list_id]

    def get_shard(position: Column) -> Column:
        return floor(position / shard_size)

    def get_shard_range(list_id: Column) -> tuple[Column, Column]:
        return get_shard(get_offset(list_id)), get_shard(get_offset(list_id + 1) - 1)

    shards = flatten(
        transform("lists", lambda list_id: sequence(*get_shard_range(list_id)))
    )
    lists_in_shard = F.filter(
        "lists", lambda list_id: col("shard").between(*get_shard_range(list_id))
    )
    queries = routed.withColumn("shard", explode(array_distinct(shards))).withColumn(
        "lists", lists_in_shard
    )
    block_counts = checkpointed(
        queries.groupBy("shard").agg(ceil(F.count("*") / BLOCK_QUERIES).alias("blocks"))
    )

    list_col = col("list")
    position = get_offset(list_col) + pmod(
        xxhash64("vec_id", "embedding"), get_offset(list_col + 1) - get_offset(list_col)
    )
    vectors = index.vectors.withColumn("shard", get_shard(position))
    return (
        join_groups(vectors, block_counts, ["shard"]).withColumn(
            "block", expr("explode(sequence(0L, blocks - 1))")
        ),
        join_groups(queries, block_counts, ["shard"]).withColumn(
            "block", pmod(xxhash64("vec_id"), "blocks")
        ),
    )


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    trials: int = 1000,
) -> float:
    """Return recall@k of ``results`` against brute force on ``trials`` sampled queries, or 1 if no neighbours exist."""
    exact = checkpointed(
        _brute_force_search(
            index,
            _sample_vectors(_prepare_queries(queries), trials, seed=1).toArrow(),
            k,
        )
    )
    return 1 - exact.join(results, ["query_id", "vec_id"], "left_anti").count() / max(
        exact.count(), 1
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return vectors.select(col("vec_id").cast("long"), "embedding").filter(is_valid)


def _prepare_queries(queries: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _sample_vectors(vectors: DataFrame, rows: int, seed: int = 0) -> DataFrame:
    return vectors.orderBy(xxhash64(lit(seed), "vec_id"), "vec_id", "embedding").limit(
        rows
    )


def _top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.withColumn("rank", rank).filter(col("rank") <= k)


def _brute_force_search(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact top ``k`` neighbours of a bounded number of queries by scanning all vectors."""
    dimensions = index.dimensions
    get_queries = cache_per_worker(index.vectors.sparkSession, lambda: queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_matrix = _to_matrix(get_queries()["embedding"], dimensions)
        unit_queries = normalise_vectors(query_matrix)[0]
        thresholds = np.full((len(query_matrix), k), -np.inf)
        for batch in _split_batches(batches):
            vectors = _to_matrix(batch["embedding"], dimensions)
            scores = unit_queries @ vectors.T
            tolerance = ROUNDING_TOLERANCE * normalise_vectors(vectors)[1]
            not_self = (
                get_queries()["vec_id"].to_numpy()[:, None]
                != batch["vec_id"].to_numpy()
            )
            thresholds = _merge_top_scores(
                thresholds, np.where(not_self, scores - tolerance, -np.inf)
            )
            rows, columns = np.nonzero(
                not_self & (scores + tolerance >= thresholds[:, :1])
            )
            yield from _exact_top_k(
                get_queries(), query_matrix, rows, batch, vectors, columns, k
            ).to_batches()

    return _top_k(index.vectors.mapInArrow(search_partition, SCORES), k)


def _search_shard(
    shard: pa.Table,
    queries: pa.Table,
    scan: DimensionScan,
    k: int,
    effort: Sequence[Accumulator],
) -> pa.Table:
    """Return each query's top ``k`` matches from the lists it probes in this shard."""
    shard, queries = shard.sort_by(
        [("list", "ascending"), ("vec_id", "ascending")]
    ), queries.sort_by("vec_id")
    vec_ids = shard["vec_id"].to_numpy()
    list_ids = shard["list"].to_numpy()
    vectors = _to_matrix(shard["embedding"], len(scan.rotation))
    unit_vectors, norms = normalise_vectors(vectors)
    vector_blocks = scan.blocks(unit_vectors)
    chunks = [
        slice(i, min(i + STEP, end))
        for start, end in pairwise(run_offsets(list_ids))
        for i in range(start, end, STEP)
    ]

    def search_batch(batch: pa.Table) -> pa.Table:
        query_matrix = _to_matrix(batch["embedding"], len(scan.rotation))
        query_ids = batch["vec_id"].to_numpy()
        query_blocks = scan.blocks(normalise_vectors(query_matrix)[0])
        probed_lists = whole(batch["lists"])
        query_indices = pc.list_parent_indices(probed_lists).to_numpy()
        probed_lists = probed_lists.flatten().to_numpy()
        # Lower bounds on each query's top k scores so far. The smallest comes first and is the pruning threshold.
        thresholds = _known_score_thresholds(batch, query_matrix, k)
        matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for chunk in chunks:
            active = query_indices[probed_lists == list_ids[chunk.start]]
            with np.errstate(all="ignore"):
                min_cosines = thresholds[active, :1] / norms[chunk]
            active_blocks = [block[active] for block in query_blocks], [
                block[chunk] for block in vector_blocks
            ]
            rows, columns, cosines, dimensions_read = scan.survivors(
                *active_blocks, min_cosines
            )
            for accumulator, amount in zip(effort, (min_cosines.size, dimensions_read)):
                accumulator.add(amount)
            not_self = query_ids[active[rows]] != vec_ids[chunk][columns]
            rows = rows[not_self]
            columns = columns[not_self]
            cosines = cosines[not_self]
            lower_bounds = np.full(min_cosines.shape, -np.inf)
            lower_bounds[rows, columns] = (cosines - ROUNDING_TOLERANCE) * norms[chunk][
                columns
            ]
            thresholds[active] = _merge_top_scores(thresholds[active], lower_bounds)
            matches.append(
                (
                    active[rows],
                    chunk.start + columns,
                    (cosines + ROUNDING_TOLERANCE) * norms[chunk][columns],
                )
            )
        rows, columns, upper_bounds = map(np.concatenate, zip(*matches))
        is_candidate = upper_bounds >= thresholds[rows, 0]
        return _exact_top_k(
            batch,
            query_matrix,
            rows[is_candidate],
            shard,
            vectors,
            columns[is_candidate],
            k,
        )

    return pa.concat_tables(
        [
            search_batch(queries.slice(start, STEP))
            for start in range(0, max(len(queries), 1), STEP)
        ]
    )


def _known_score_thresholds(
    queries: pa.Table, query_matrix: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's ``known`` scores divided by its norm, ascending, or -inf if it has fewer than ``k``."""
    known_scores = whole(queries["known"])
    thresholds = np.full((len(queries), k), -np.inf)
    is_full = pc.list_value_length(known_scores).fill_null(0).to_numpy() == k
    with np.errstate(all="ignore"):
        thresholds[is_full] = (
            known_scores.filter(is_full).flatten().to_numpy().reshape(-1, k)
            / normalise_vectors(query_matrix)[1][is_full, None]
        )
    return np.sort(np.where(np.isfinite(thresholds), thresholds, -np.inf), axis=1)


def _exact_top_k(
    queries: pa.Table,
    query_matrix: np.ndarray,
    rows: np.ndarray,
    candidates: pa.Table | pa.RecordBatch,
    candidate_matrix: np.ndarray,
    columns: np.ndarray,
    k: int,
) -> pa.Table:
    """Rescore the given pairs and keep each query's top ``k``. Sums run left to right, so identical vectors tie."""
    scores = np.zeros(len(rows))
    for query_values, candidate_values in zip(
        query_matrix.T.copy(), candidate_matrix.T.copy()
    ):
        scores += query_values[rows] * candidate_values[columns]
    embeddings = queries["embedding"], candidates["embedding"]
    query_truncated, candidate_truncated = (
        pc.list_value_length(side).to_numpy() > query_matrix.shape[1]
        for side in embeddings
    )
    for pair in np.flatnonzero(query_truncated[rows] & candidate_truncated[columns]):
        products = [
            x * y
            for x, y in zip(
                embeddings[0][rows[pair]].as_py(), embeddings[1][columns[pair]].as_py()
            )
        ]
        scores[pair] = np.cumsum(products)[-1]
    order = np.lexsort((candidates["vec_id"].to_numpy()[columns], -scores, rows))
    top_pairs = order[
        np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
    ]
    neighbours = {
        name: candidates[name].take(columns[top_pairs]) for name in ("vec_id", "list")
    }
    return pa.table(
        {
            "query_id": queries["vec_id"].take(rows[top_pairs]),
            **neighbours,
            "score": scores[top_pairs],
        }
    )


def _merge_top_scores(top_scores: np.ndarray, new_scores: np.ndarray) -> np.ndarray:
    """Return each row's top k scores from both arrays, minimum first, where k is the width of ``top_scores``."""
    return np.partition(
        np.hstack([new_scores, top_scores]), new_scores.shape[1], axis=1
    )[:, new_scores.shape[1] :]


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, STEP)
        for batch in batches
        for start in range(0, len(batch), STEP)
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    embeddings = pc.list_slice(whole(embeddings), 0, dimensions)
    matrix = np.zeros((len(embeddings), dimensions))
    has_value = (
        np.arange(dimensions) < pc.list_value_length(embeddings).to_numpy()[:, None]
    )
    matrix[has_value] = embeddings.flatten().to_numpy()
    return matrix


def _augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    unit_vectors, norms = normalise_vectors(vectors)
    scaled_norms = np.minimum(norms / max_norm, 1)[:, None]
    return np.hstack(
        [unit_vectors * scaled_norms, np.sqrt(1 - scaled_norms**2)]
    ).astype(np.float32)


def _k_means(points: np.ndarray, count: int, iterations: int = 8) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, seeded with the first ``count`` points. Points must be in random order."""
    centroids = points[:count].copy()
    for _ in range(iterations):
        labels = _nearest_centroids(points, centroids)
        totals = np.zeros_like(centroids)
        np.add.at(totals, labels, points)
        cluster_sizes = np.bincount(labels, minlength=count)[:, None]
        np.divide(totals, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_squared_norms = (centres**2).sum(axis=1) / 2
    chunks = np.split(points, range(STEP, len(points), STEP))
    return np.concatenate(
        [(chunk @ centres.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )
