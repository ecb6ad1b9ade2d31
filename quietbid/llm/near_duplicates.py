"""Near-duplicate detection using SuperMinHash LSH banding, exact Jaccard verification and union-find.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that match in a band share a bucket. Overlapping buckets are merged into a neighbourhood,
   so each text is shuffled about once rather than once per band.
3. Each neighbourhood is partitioned into task-sized tiles. Union-find over a tile's full shingle sets
   emits one edge per node instead of all pairs. A few anchor nodes are replicated to every tile to
   connect large groups across tiles.
4. Nodes in different tiles that are still unconnected are compared unless a prefix filter rules them out.
5. The connected components of the edges are the duplicate groups.

Bucket sizes are not capped, so banding is the only source of false negatives: with the default bands,
about three per million pairs at exactly 80 percent similarity, and far fewer above that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from quietbid.llm.batches import make_text_udf
from quietbid.llm.documents import (
    materialize_for_join,
    with_row_key,
    materialize_with_cleanup,
    make_row_key,
)
from quietbid.llm.groups import map_groups
from quietbid.llm.superminhash import (
    compute_band_keys,
    select_rare_prefixes,
    build_shingle_sets,
    compute_signatures,
    cluster_similar_sets,
)
from quietbid.scaling.components import connected_components
from quietbid.scaling.joins import look_up, aggregate_for_skew_join
from quietbid.scaling.scratch import materialize

# Anchors make up about a quarter of a tile, clamped to these bounds.
_FEWEST_ANCHORS, _MOST_ANCHORS = 2, 32
_SIGNATURE_SCHEMA = "n_shingles long, digest binary, buckets array<long>"


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are near-duplicates if their shingle sets have a Jaccard similarity of at least ``min_percent``.

    A lower threshold needs more ``bands`` or fewer ``band_slots``. ``tile_shingles`` is the target
    number of shingles per tile, which controls task size.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_slots: int = 5
    tile_shingles: int = 400_000


DEFAULT_SIMILARITY_SETTINGS = SimilaritySettings()


def group_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY_SETTINGS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` for each input row.

    Words are compared with A-Z lowercased. A text shorter than one shingle counts as a single shingle.
    A null or wordless text has no shingles and forms its own group. Texts are never truncated. Rows are
    matched on text only, so a duplicate id gets one row per text. ``component_id`` is null only if every
    id in the group is null. Empty input gives empty output.
    """
    component_id = col("first_key.doc_id")
    is_kept = col("key.doc_id").eqNullSafe(component_id)
    return _assign_duplicate_groups(docs, similarity).select(
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY_SETTINGS
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row with the minimum id per :func:`group_near_duplicates` group."""
    is_canonical = (col("key") == col("first_key")).alias("stays")
    key_counts = (
        _assign_duplicate_groups(docs, similarity)
        .filter("n_shingles > 0")
        .groupBy("key", is_canonical)
        .count()
    )
    duplicate_keys = materialize_for_join(
        key_counts.filter("NOT stays OR count > 1"), "surplus-copies"
    )
    keyed_docs = with_row_key(docs)
    repeated_canonical_keys = duplicate_keys.filter("stays")
    deduplicated = keyed_docs.join(duplicate_keys, "key", "left_anti")
    if not repeated_canonical_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(repeated_canonical_keys, "key", "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduplicated.select("doc.*")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``first_key``, the minimum key in its group."""

    def compute_groups() -> DataFrame:
        texts = docs.select(make_row_key().alias("key"), col("text").cast("binary"))
        signature_udf = make_text_udf(
            lambda batch: _compute_lsh_signatures(batch, similarity), _SIGNATURE_SCHEMA
        )
        signatures = materialize(
            texts.select("key", signature_udf("text").alias("signed")).select(
                "key", "signed.*"
            ),
            "signatures",
        )
        nodes = materialize(_deduplicate_shingle_sets(signatures), "distinct-sets")

        edges = _build_similarity_edges(nodes, texts, similarity).withColumn(
            "graph", lit(0)
        )
        components = connected_components(edges, "graph", "node", "root").drop("graph")
        members = nodes.join(components, "node", "left").filter(
            "root IS NOT NULL OR copies > 1"
        )
        members = members.select(
            "digest", "key", coalesce("root", "node").alias("root")
        )
        first_keys = aggregate_for_skew_join(
            members, ["root"], F.min("key").alias("first_key")
        )
        first_key_by_digest = materialize(
            members.join(first_keys, "root").select("digest", "first_key"),
            "group-firsts",
        )
        grouped = look_up(signatures, first_key_by_digest, "digest", spread_by=["key"])
        return grouped.select(
            "key", "n_shingles", coalesce("first_key", "key").alias("first_key")
        )

    return materialize_with_cleanup(
        docs.sparkSession, "near-duplicate-groups", compute_groups
    )


def _compute_lsh_signatures(
    texts: Sequence[bytes], similarity: SimilaritySettings
) -> dict[str, Sequence]:
    shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [
            hashlib.blake2b(shingles, digest_size=16).digest()
            for shingles in shingle_sets
        ],
        "buckets": list(
            compute_band_keys(
                compute_signatures(
                    shingle_sets, similarity.bands * similarity.band_slots
                ),
                similarity.bands,
            )
        ),
    }


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set. Node ids are stable only after materialization."""
    shared_columns = (first(name).alias(name) for name in ("n_shingles", "buckets"))
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    nodes = by_digest.agg(
        F.min("key").alias("key"), count("*").alias("copies"), *shared_columns
    )
    return nodes.withColumn("node", monotonically_increasing_id())


def _build_similarity_edges(
    nodes: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as all similar pairs that share a bucket."""
    members = _build_neighbourhoods(nodes).join(
        nodes.select("node", "key", "n_shingles"), "node"
    )
    members = materialize(members, "neighbourhoods")
    candidate_keys = materialize_for_join(
        members.select("key", "node").distinct(), "candidates"
    )
    candidates = materialize(
        texts.join(candidate_keys, "key").drop("key").dropDuplicates(["node"]),
        "candidate-texts",
    )

    tile_clusters = map_groups(
        _assign_tiles(members, similarity).join(candidates, "node"),
        ["hub", "tile"],
        ["follower", "node"],
        lambda rows: _cluster_tile(list(rows), similarity),
        "hub long, tile long, node long, root long, n_shingles long, prefix array<long>",
    )
    tile_clusters = materialize(tile_clusters, "tile-links")
    edges = tile_clusters.select("node", "root")
    followers = tile_clusters.filter("prefix IS NOT NULL")
    split_hubs = materialize(
        followers.groupBy("hub")
        .agg(_has_multiple_roots_and_tiles())
        .filter("is_divided"),
        "divided-hubs",
    )
    if split_hubs.isEmpty():
        return edges
    unresolved_nodes = _filter_by_shared_prefix(
        look_up(followers, split_hubs, "hub", ["node"]).filter("is_divided")
    )
    cross_tile_edges = map_groups(
        _build_tile_pairs(materialize(unresolved_nodes, "undecided"), similarity).join(
            candidates, "node"
        ),
        ["hub", "tile", "other_tile"],
        ["node"],
        lambda rows: _merge_roots(list(rows), similarity),
        "node long, root long",
    )
    return edges.union(cross_tile_edges)


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return (``hub``, ``node``) rows such that any two nodes in the same bucket share a hub."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    buckets = aggregate_for_skew_join(
        node_buckets,
        ["bucket"],
        F.min("node").alias("lowest"),
        count("*").alias("members"),
    )
    neighbours = (
        node_buckets.join(buckets.filter("members > 1"), "bucket")
        .select("node", "lowest")
        .distinct()
    )
    neighbours = materialize(neighbours, "bucket-neighbours")
    hubs = aggregate_for_skew_join(
        neighbours, ["node"], F.min("lowest").alias("hub")
    ).withColumnRenamed("node", "lowest")
    return neighbours.join(hubs, "lowest").select("hub", "node").distinct()


def _assign_tiles(members: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Assign each ``follower`` (non-anchor) to one ``tile`` of its neighbourhood and replicate anchors to all tiles."""
    n_tiles = least(_count_tiles(F.sum("n_shingles"), similarity), count("*"))
    large_hubs = (
        members.groupBy("hub")
        .agg(count("*").alias("members"), n_tiles.alias("tiles"))
        .filter("tiles > 1")
    )
    with_hub_sizes = look_up(
        members, materialize(large_hubs, "crowded-hubs"), "hub", ["node"]
    ).fillna(1, ["members", "tiles"])
    n_anchors = least(
        greatest(expr("members / tiles / 4"), lit(_FEWEST_ANCHORS)), lit(_MOST_ANCHORS)
    )
    is_follower = pmod(xxhash64("hub", "node"), "members") >= n_anchors
    assigned_tile = array(pmod(xxhash64("node"), "tiles"))
    all_tiles = sequence(lit(0), col("tiles") - 1)
    tile = explode(when(is_follower, assigned_tile).otherwise(all_tiles))
    return with_hub_sizes.select(
        "hub", "node", "tiles", is_follower.alias("follower"), tile.alias("tile")
    )


def _cluster_tile(
    rows: Sequence[dict], similarity: SimilaritySettings
) -> Iterator[dict]:
    """Yield each node with its root. Anchors sort first, so a cluster containing one has the same root in every tile."""
    shingle_sets = build_shingle_sets(
        [row["text"] for row in rows], similarity.shingle_words
    )
    roots = cluster_similar_sets(
        shingle_sets, np.arange(len(rows)), similarity.min_percent
    )
    prefixes = [None] * len(rows)
    if rows[0]["tiles"] > 1:
        n_anchors = sum(not row["follower"] for row in rows)
        rare_prefixes = select_rare_prefixes(
            shingle_sets[n_anchors:], shingle_sets[:n_anchors], similarity.min_percent
        )
        prefixes[n_anchors:] = (prefix.view(np.int64) for prefix in rare_prefixes)
    for row, shingles, root, prefix in zip(
        rows, shingle_sets, roots, prefixes, strict=True
    ):
        key_fields = {name: row[name] for name in ("hub", "tile", "node")}
        yield key_fields | {
            "root": rows[root]["node"],
            "n_shingles": len(shingles),
            "prefix": prefix,
        }


def _has_multiple_roots_and_tiles() -> Column:
    """Return an aggregate that is true when a group has more than one root and more than one tile."""
    return ((F.min("root") < F.max("root")) & (F.min("tile") < F.max("tile"))).alias(
        "is_divided"
    )


def _filter_by_shared_prefix(followers: DataFrame) -> DataFrame:
    """Keep nodes with a prefix element that also occurs under another root and in another tile."""
    prefix_elements = followers.withColumn("element", explode("prefix"))
    shared_elements = aggregate_for_skew_join(
        prefix_elements, ["hub", "element"], _has_multiple_roots_and_tiles()
    ).filter("is_divided")
    unresolved_nodes = prefix_elements.join(
        shared_elements, ["hub", "element"], "left_semi"
    )
    return unresolved_nodes.select("hub", "node", "root", "n_shingles").distinct()


def _build_tile_pairs(
    unresolved_nodes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Replicate each node to every tile pair it is compared in, skipping pairs within a hub's largest group."""
    group_sizes = unresolved_nodes.groupBy("hub", "root").agg(
        F.sum("n_shingles").alias("shingles")
    )
    layout = group_sizes.groupBy("hub").agg(
        F.max(struct("shingles", "root"))["root"].alias("largest"),
        _count_tiles(F.max("shingles"), similarity).alias("inner"),
        greatest(
            _count_tiles(F.sum("shingles") - F.max("shingles"), similarity), lit(1)
        ).alias("outer"),
    )
    in_largest = col("root") == col("largest")
    n_inner = col("inner")
    n_outer = col("outer")
    own_tile = when(in_largest, n_outer + pmod(xxhash64("node"), n_inner)).otherwise(
        pmod(xxhash64("node"), n_outer)
    )
    partner_tiles = sequence(
        lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    with_layout = look_up(
        unresolved_nodes, materialize(layout, "tile-layout"), "hub", ["node"]
    )
    paired = with_layout.withColumn("own", own_tile).withColumn(
        "partner", explode(partner_tiles)
    )
    pair_columns = least("own", "partner").alias("tile"), greatest(
        "own", "partner"
    ).alias("other_tile")
    return paired.filter("own <> partner").select("hub", "node", "root", *pair_columns)


def _merge_roots(
    rows: Sequence[dict], similarity: SimilaritySettings
) -> Iterator[dict]:
    shingle_sets = build_shingle_sets(
        [row["text"] for row in rows], similarity.shingle_words
    )
    initial_roots = np.array([row["root"] for row in rows])
    merged_roots = cluster_similar_sets(
        shingle_sets, initial_roots, similarity.min_percent
    )
    for node, root in set(
        zip(initial_roots.tolist(), merged_roots.tolist(), strict=True)
    ):
        if node != root:
            yield {"node": node, "root": root}


def _count_tiles(n_shingles: Column, similarity: SimilaritySettings) -> Column:
    return ceil(n_shingles / similarity.tile_shingles)
