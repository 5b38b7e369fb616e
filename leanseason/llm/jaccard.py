"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

Each document is represented by its set of distinct word n-grams, with A-Z lowercased. A text shorter than n words has
one shingle, and a null or wordless text has none and matches nothing. Shingles are compared by 64-bit hashes.

1. Identical texts are deduplicated into one set, and sets that cannot have a match are pruned (``shingles``).
2. A single tree over all sets would prune nothing, because the bitmaps of unrelated sets quickly saturate. Instead,
   each candidate *group* of sets sharing a rare shingle gets its own tree. Any two matching sets share a group.
3. Each group is split into *tiles* of bounded size. Tree nodes above the tiles are rows, which Spark traverses level
   by level with joins. Each remaining tile pair goes to a task, which continues down to individual sets. There every
   token has its own bit, so the final bound is the exact overlap.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from leanseason.llm.buffers import unpack
from leanseason.llm.columns import text_digest
from leanseason.llm.shingles import Similarity, build_reduced_sets
from leanseason.llm.signature_tree import (
    ConnectedComponents,
    Node,
    Signature,
    find_candidate_pairs,
)
from leanseason.operators.components import connected_components
from leanseason.operators.execution import checkpointed, checkpoint_with_metric
from leanseason.operators.groups import join_salted
from leanseason.operators.ranking import with_preceding_total
from leanseason.operators.sieve import divided

# Target number of sets per tile. A tile holds fewer if it reaches the token limit first.
TILE_SETS = 128
TILE_TOKENS = 1 << 18

# Maximum number of children and hashed bitmap width for the nodes above the tiles.
FAN_OUT = 32
NODE_BITS = 1 << 16
SIGNATURE = "struct<bitmap: binary, hidden: long, smallest: long, largest: long>"
NODES = f"group long, index long, label long, signature {SIGNATURE}"


class JaccardJoin(NamedTuple):
    """The result of :func:`jaccard_join`.

    ``members``: ``doc_id``, ``n_shingles`` and ``representative``, the smallest id with the same text.
    ``pairs``: representatives ``a`` and ``b``, ``overlap`` and ``union`` for each matching pair of distinct texts.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_join(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> JaccardJoin:
    """Find all similar pairs of distinct texts, and map each row to its representative.

    Exact duplicates are not expanded into pairs. A wordless document is its own representative, and a text with only
    null ids has a null representative. The number of pairs is quadratic in the number of near-duplicates; use
    :func:`jaccard_components` to avoid that. Empty input returns no rows.
    """
    rows, sets = _build_rows_and_sets(documents, similarity)
    representatives = rows.groupBy("digest").agg(
        F.min("doc_id").alias("representative")
    )
    texts = checkpointed(
        sets.select("digest", "node", "size").join(representatives, "digest")
    )
    tile_pairs = _candidate_tile_pairs(
        _with_tokens(_candidate_groups(sets), sets).withColumn("label", col("node")),
        similarity.percent,
    )
    matches = tile_pairs.groupBy("group", "left", "right").applyInArrow(
        lambda members: _find_similar_pairs(members, similarity.percent),
        "one long, other long, overlap long, union long",
    )
    pairs = matches.distinct()
    for side in ("one", "other"):
        id_lookup = texts.selectExpr(f"node AS {side}", f"representative AS {side}_id")
        pairs = join_salted(checkpointed(pairs), id_lookup, [side])
    ids = array_sort(array("one_id", "other_id"))
    members = join_salted(rows, texts, ["digest"]).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size = 0, doc_id, representative) AS representative",
    )
    return JaccardJoin(
        members, pairs.select(ids[0].alias("a"), ids[1].alias("b"), "overlap", "union")
    )


def jaccard_components(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Rows with the same id count as separate documents. A row with a null id can match others, but is ignored when
    choosing the component id. Texts are never truncated. Empty input returns no rows.
    """
    return _assign_components(documents, similarity).selectExpr(
        "doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per connected component, with all its columns, choosing the smallest id (nulls last).

    Wordless documents are all kept, except that rows with the same id and text are always deduplicated. A Bloom filter
    on the ids with rows to drop keeps the other texts out of the shuffle. Its size is fixed, so beyond roughly ten
    million such ids its false positive rate rises. This shuffles more texts but does not change the result.
    """
    is_representative = expr("doc_id <=> first.doc_id AND digest = first.digest").alias(
        "stays"
    )
    decisions = (
        _assign_components(documents, similarity)
        .groupBy("doc_id", "digest", is_representative)
        .count()
    )
    affected = checkpointed(decisions.filter("NOT stays OR count > 1"))
    rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    candidates, unaffected = divided(rows, affected, ["doc_id"])
    key = struct("doc_id", text_digest("row.text").alias("digest")).alias("key")
    drop_keys = affected.filter("NOT stays").select(
        struct("doc_id", "digest").alias("key")
    )
    deduplicated = (
        candidates.select(key, "row")
        .dropDuplicates(["key"])
        .join(drop_keys.hint("merge"), "key", "left_anti")
    )
    return unaffected.select("row").union(deduplicated.select("row")).select("row.*")


def _build_rows_and_sets(
    documents: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    doc_id = col("doc_id").cast("long")
    size = octet_length("text").alias("bytes")
    rows, total_bytes = checkpoint_with_metric(
        documents.select(doc_id, text_digest("text").alias("digest"), size),
        F.sum("bytes"),
    )
    return rows.drop("bytes"), checkpointed(
        build_reduced_sets(documents, total_bytes or 0, similarity)
    )


def _assign_components(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``doc_id``, ``digest`` and ``size``, with its component's representative as ``first``."""
    rows, sets = _build_rows_and_sets(documents, similarity)
    texts = _with_component_label(
        sets.select("digest", "node", "size"),
        _find_set_components(sets, similarity.percent),
    )
    labelled = checkpointed(join_salted(rows, texts.drop("node"), ["digest"]))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    with_first = join_salted(
        labelled,
        labelled.groupBy("label").agg(F.min(sort_key).alias("first")),
        ["label"],
    )
    return with_first.withColumn(
        "first", when(col("size") == 0, sort_key).otherwise(col("first"))
    )


def _with_component_label(sets: DataFrame, components: DataFrame) -> DataFrame:
    return sets.join(components, "node", "left").select(
        *sets.columns, coalesce("component", "node").alias("label")
    )


def _find_set_components(sets: DataFrame, percent: int) -> DataFrame:
    """Return the ``component`` of each ``node`` with at least one match.

    Each tile is first self-joined, which resolves all single-tile groups. In larger groups each set is assigned to two
    random tiles, so a large cluster of near-duplicates is connected across tiles in linear time. Only groups that
    still span several components are then traversed in full, skipping nodes that are already connected.
    """
    groups = _candidate_groups(sets)
    # Assigning each set twice across four times as many tiles leaves them half full, so a few can share a task.
    full_tiles = F.sum("load") / TILE_TOKENS
    num_tiles = when(full_tiles > 1, ceil(4 * full_tiles)).otherwise(1)
    tile_counts = groups.groupBy("group").agg(num_tiles.alias("tiles"))
    groups, max_tiles = checkpoint_with_metric(
        join_salted(groups, tile_counts, ["group"]), F.max("tiles")
    )
    tile_ids = array(
        *(pmod(xxhash64(lit(seed), "group", "node"), "tiles") for seed in range(2))
    )
    tiled = _with_tokens(groups, sets).select(
        "*", explode(array_distinct(tile_ids)).alias("tile")
    )
    edges = _label_merge_edges(
        tiled.withColumns({"label": col("node"), "side": lit(0)}),
        ["group", "tile"],
        percent,
    )
    components = checkpointed(connected_components(edges))
    if (max_tiles or 0) <= 1:
        return components

    multi_tile = checkpointed(
        _with_component_label(groups.filter("tiles > 1"), components)
    )
    disconnected = (
        multi_tile.groupBy("group")
        .agg((F.min("label") < F.max("label")).alias("divided"))
        .filter("divided")
    )
    unresolved, num_unresolved = checkpoint_with_metric(
        join_salted(multi_tile, disconnected.select("group"), ["group"]), count("*")
    )
    if not num_unresolved:
        return components
    tile_pairs = _candidate_tile_pairs(
        _with_tokens(_merge_overlapping_groups(unresolved.drop("tiles")), sets), percent
    )
    edges = _label_merge_edges(tile_pairs, ["group", "left", "right"], percent)
    label_mapping = checkpointed(connected_components(edges)).toDF("label", "component")
    relabelled = join_salted(
        components.toDF("node", "label"), label_mapping, ["label"], "left"
    )
    updated = relabelled.select(
        "node", coalesce("component", "label").alias("component")
    )
    return updated.unionByName(
        label_mapping.toDF("node", "component").join(components, "node", "left_anti")
    )


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """Return one row per candidate ``group`` and ``node``, with the ``load`` that the set adds to a tile.

    Sets that share a prefix shingle are grouped under their smallest node id. Near-duplicates share most of their
    prefix, so this produces a few groups rather than one per shingle.
    """
    load = least(
        greatest(expr("length(shared) DIV 8"), lit(TILE_TOKENS // TILE_SETS)),
        lit(TILE_TOKENS),
    )
    postings = sets.select(
        "node", load.alias("load"), explode("prefix").alias("shingle")
    )
    shingle_groups = (
        postings.groupBy("shingle")
        .agg(F.min("node").alias("group"), count("*").alias("sets"))
        .filter("sets > 1")
    )
    return checkpointed(
        join_salted(postings, shingle_groups, ["shingle"])
        .select("group", "node", "load")
        .distinct()
    )


def _merge_overlapping_groups(members: DataFrame) -> DataFrame:
    """Merge overlapping groups where that reduces the number of candidate pairs, and return the new memberships.

    Texts from the same template share many groups and would be compared again in each. Groups connected by common
    members form a *pool*, which either stays as separate groups or becomes one deduplicated group, whichever is
    cheaper. No candidate pair is lost.
    """
    min_groups = members.groupBy("node").agg(F.min("group").alias("a"))
    overlaps = (
        members.join(min_groups, "node")
        .selectExpr("a", "group AS b")
        .filter("a != b")
        .distinct()
    )
    pools, num_overlapping = checkpoint_with_metric(
        connected_components(overlaps).toDF("group", "pool"), count("*")
    )
    if not num_overlapping:
        return members
    pool_members = checkpointed(join_salted(members, pools, ["group"]))
    pair_cost = F.pow(F.sum("load"), 2)
    group_costs = pool_members.groupBy("pool", "group").agg(pair_cost.alias("pairs"))
    separate_costs = group_costs.groupBy("pool").agg(F.sum("pairs").alias("apart"))
    merged_costs = (
        pool_members.select("pool", "node", "load")
        .distinct()
        .groupBy("pool")
        .agg(pair_cost.alias("together"))
    )
    pools_to_merge = (
        separate_costs.join(merged_costs, "pool")
        .filter("together < apart")
        .selectExpr("pool", "pool AS merged")
    )
    regrouped = join_salted(
        members, pools.join(pools_to_merge, "pool").drop("pool"), ["group"], "left"
    )
    return checkpointed(
        regrouped.withColumn("group", coalesce("merged", "group"))
        .drop("merged")
        .distinct()
    )


def _with_tokens(members: DataFrame, sets: DataFrame) -> DataFrame:
    return members.join(
        sets.filter("shared IS NOT NULL").select("node", "size", "shared"), "node"
    )


def _candidate_tile_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return members by ``side`` for each group's tile pairs (``left``, ``right``) that may match across labels."""
    ordered = with_preceding_total(
        members, ["group", "label", "size", "node"], "load", "position"
    )
    tiled = ordered.selectExpr(
        "group", f"position DIV {TILE_TOKENS} AS index", "label", "size", "shared"
    )
    nodes = checkpointed(
        tiled.groupBy("group", "index").applyInArrow(
            lambda tile: _parent_node_row(tile, _hashed_signatures(tile)), NODES
        )
    )
    spans = nodes.groupBy("group").agg((F.max("index") - F.min("index")).alias("span"))
    max_span = spans.agg(F.max("span")).first()[0] or 0
    levels = [nodes]
    while max_span >= FAN_OUT:
        parents = (
            levels[-1]
            .withColumn("index", expr(f"index DIV {FAN_OUT}"))
            .groupBy("group", "index")
        )
        levels.append(
            checkpointed(
                parents.applyInArrow(
                    lambda rows: _parent_node_row(
                        rows, _deserialise_signatures(rows["signature"])
                    ),
                    NODES,
                )
            )
        )
        max_span = -(-max_span // FAN_OUT)

    roots = levels[-1].groupBy("group").agg(collect_list("index").alias("children"))
    parents = roots.selectExpr("group", "children AS lefts", "children AS rights")
    for nodes in reversed(levels):
        pairs = checkpointed(_promising_children(parents, nodes, percent))
        left_children, right_children = (
            sequence(side * FAN_OUT, (side + 1) * FAN_OUT - 1)
            for side in (pairs.left, pairs.right)
        )
        parents = pairs.select(
            "group", left_children.alias("lefts"), right_children.alias("rights")
        )
    sides = pairs.select(
        "*", posexplode(array_distinct(array("left", "right"))).alias("side", "index")
    )
    return join_salted(sides, tiled, ["group", "index"], share_rows=FAN_OUT)


def _promising_children(
    parents: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    """Run one step of the dual-tree traversal, returning node pairs from ``lefts`` and ``rights`` that may match."""

    @arrow_udf("boolean")
    def may_link(left_signatures: pa.Array, right_signatures: pa.Array) -> pa.Array:
        signature_pairs = zip(
            _deserialise_signatures(left_signatures),
            _deserialise_signatures(right_signatures),
        )
        return pa.array(
            [left.may_link(right, percent) for left, right in signature_pairs],
            pa.bool_(),
        )

    def join_nodes(pairs: DataFrame, side: str, indices: Column) -> DataFrame:
        side_nodes = nodes.toDF("group", side, f"{side}_label", f"{side}_signature")
        return pairs.withColumn(side, explode(indices)).join(
            side_nodes, ["group", side]
        )

    with_left = join_nodes(parents, "left", col("lefts"))
    pairs = join_nodes(
        with_left, "right", F.filter("rights", lambda right: right >= col("left"))
    )
    unconnected = pairs.filter("(left_label = right_label) IS NOT TRUE")
    return unconnected.filter(may_link("left_signature", "right_signature")).select(
        "group", "left", "right"
    )


def _label_merge_edges(
    members: DataFrame, group_cols: list[str], percent: int
) -> DataFrame:
    """Return edges between labels that give the same connectivity as all matches in each ``group_cols`` group."""

    def merge_labels(tiles):
        tiles = tiles.sort_by(
            [("side", "ascending"), ("size", "ascending"), ("label", "ascending")]
        )
        components = ConnectedComponents(tiles["label"].to_pylist())
        for _ in find_candidate_pairs(
            *_build_signature_trees(tiles, _exact_signatures(tiles)),
            percent,
            components,
        ):
            pass
        return _long_table(components.merges(), "a", "b")

    return (
        members.select(*group_cols, "side", "label", "size", "shared")
        .groupBy(*group_cols)
        .applyInArrow(merge_labels, "a long, b long")
    )


def _find_similar_pairs(tiles: pa.Table, percent: int) -> pa.Table:
    tiles = tiles.sort_by([("side", "ascending"), ("size", "ascending")])
    labels = tiles["label"].to_pylist()
    signatures = _exact_signatures(tiles)
    matches = []
    for left, right in find_candidate_pairs(
        *_build_signature_trees(tiles, signatures), percent
    ):
        overlap = signatures[left].most_overlap(signatures[right])
        union = signatures[left].smallest + signatures[right].smallest - overlap
        matches.append((*sorted((labels[left], labels[right])), overlap, union))
    return _long_table(matches, "one", "other", "overlap", "union")


def _build_signature_trees(
    tiles: pa.Table, signatures: list[Signature]
) -> tuple[Node, Node]:
    """Build one tree per side from rows sorted by side. With only one side, return the same tree twice."""
    left_count = int(np.count_nonzero(tiles["side"].to_numpy() == 0))
    left = Node.over(signatures, 0, left_count)
    return left, (
        Node.over(signatures, left_count, len(tiles))
        if left_count < len(tiles)
        else left
    )


def _exact_signatures(sets: pa.Table) -> list[Signature]:
    """Build collision-free signatures, with one bit per distinct token in ``sets``."""
    tokens, offsets = unpack(sets["shared"], np.uint64)
    return _build_signatures(sets, np.unique(tokens, return_inverse=True)[1], offsets)


def _hashed_signatures(sets: pa.Table) -> list[Signature]:
    tokens, offsets = unpack(sets["shared"], np.uint64)
    return _build_signatures(sets, tokens % NODE_BITS, offsets)


def _build_signatures(
    sets: pa.Table, bits: np.ndarray, offsets: np.ndarray
) -> list[Signature]:
    sizes = sets["size"].to_pylist()
    return [
        Signature.of_set(bits[start:end], size)
        for (start, end), size in zip(pairwise(offsets), sizes)
    ]


def _deserialise_signatures(signatures: pa.Array) -> list[Signature]:
    return [
        Signature(**row | {"bitmap": int.from_bytes(row["bitmap"], "little")})
        for row in signatures.to_pylist()
    ]


def _parent_node_row(children: pa.Table, signatures: list[Signature]) -> pa.Table:
    """Build the parent node's row. Its label is null unless all children share the same label."""
    parent_signature = Signature.covering(signatures)
    labels = children["label"].unique()
    fields = parent_signature._replace(
        bitmap=parent_signature.bitmap.to_bytes(NODE_BITS // 8, "little")
    )
    signature = pa.StructArray.from_arrays(
        [pa.array([field]) for field in fields], Signature._fields
    )
    label = labels if len(labels) == 1 else pa.nulls(1, pa.int64())
    return (
        children.select(["group", "index"])[:1]
        .append_column("label", label)
        .append_column("signature", signature)
    )


def _long_table(rows: list[tuple[int, ...]], *names: str) -> pa.Table:
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], pa.int64())
            for i, name in enumerate(names)
        }
    )
