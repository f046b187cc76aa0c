"""Near-duplicate detection with MinHash LSH, using hub-and-spoke instead of all-pairs comparison.

Exact duplicates are reduced to one canonical document. Each bucket's members are compared with its
most central member, the hub, so a bucket of size n costs n - 1 comparisons. This resolves nearly
all buckets.

Matching pairs are grouped into connected components. An unmatched member (`stray`), one outside
its hub's group, may still be similar to another member. An exact upper bound on overlap prunes
those that only share boilerplate. The rest act as hubs within tiles of bounded size, which emit
only edges between different groups. Two similar documents that share any bucket therefore always
end up in the same component. Every edge is verified against the full shingle sets.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    min_by,
    struct,
)

from barwright.llm.arrays import (
    lists_from_offsets,
    lengths_to_offsets,
    row_sums,
    build_struct_array,
)
from barwright.llm.documents import (
    materialize_distinct,
    select_document_results,
    split_by_id_filter,
    apply_text_kernel,
    text_sha256,
    sanitized_text,
    exclude_documents,
)
from barwright.llm.minhash import (
    compute_band_buckets,
    hash_shingles,
    build_shingle_set,
    compute_signatures,
)
from barwright.operators.components import find_connected_components
from barwright.operators.skew import salted_join
from barwright.runtime.scratch import materialize

# Approximate maximum number of shingles on each side of a tile.
BLOCK_SHINGLES = 200_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard similarity threshold (`percent`) and LSH banding parameters.

    A pair with similarity s shares no bucket with probability (1 - s^band_rows)^bands. By default,
    this false negative rate is 6 in 100,000 at the threshold and below 1e-6 for s >= 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 6

    def reached(
        self, intersection_size: int | Column, total_size: int | Column
    ) -> bool | Column:
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def holds(self, left: set, right: set) -> bool:
        return bool(left) and self.reached(len(left & right), len(left) + len(right))


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `n_shingles` and `component_id`, the minimum id in its duplicate cluster.

    The document with that id is marked `kept`. Texts are ASCII-lowercased and split on ASCII
    whitespace. Rows with a null or blank text or a null id match nothing and are kept. Rows with
    the same id are treated as versions of one document and share its component. Duplicate rows are
    compared once and preserved in the output. Empty input returns an empty result.
    """
    sketches = materialize(
        select_document_results(docs, _minhash_sketch(similarity), text_sha256())
    )
    valid_sketches = _with_canonical_id(
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    )
    members = _get_shared_bucket_members(valid_sketches.filter("doc_id = first_copy"))
    candidate_docs = split_by_id_filter(docs, members)[0].select(
        "doc_id", sanitized_text().alias("text")
    )
    texts = materialize_distinct(candidate_docs)
    spokes = _compared(_build_hub_member_pairs(members), texts, similarity)
    exact_edges = valid_sketches.selectExpr("doc_id AS node", "first_copy AS to")
    groups = find_connected_components(
        exact_edges.union(spokes.filter("similar").select("doc_id", "hub"))
    )
    roots = _merge_groups_via_unmatched(groups, spokes, texts, similarity).toDF(
        "doc_id", "root"
    )
    return salted_join(sketches.drop("buckets"), roots, ["doc_id"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        col("root").isNull().alias("kept"),
        "text_sha256",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate with `find_near_duplicates`, keeping the rows with each component's minimum id."""
    return exclude_documents(
        docs, find_near_duplicates(docs, similarity).filter("NOT kept")
    )


def _minhash_sketch(similarity: SimilarityConfig) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_shingles(texts, similarity.shingle_words)
        signatures = compute_signatures(
            hashes, offsets, similarity.bands * similarity.band_rows
        )
        buckets = compute_band_buckets(signatures, similarity.bands).ravel()
        bucket_offsets = lengths_to_offsets(np.full(len(texts), similarity.bands))
        return build_struct_array(
            n_shingles=np.diff(offsets),
            buckets=lists_from_offsets(buckets, bucket_offsets),
        )

    return apply_text_kernel(
        compute_sketches, "n_shingles bigint, buckets array<bigint>"
    )


def _with_canonical_id(sketches: DataFrame) -> DataFrame:
    """Add `first_copy`, the minimum id among documents with identical text."""
    groups = sketches.groupBy("text_sha256").agg(
        F.min("doc_id").alias("first_copy"), count("*").alias("copies")
    )
    canonical_ids = materialize(groups.filter("copies > 1").drop("copies"))
    joined = salted_join(sketches, canonical_ids, ["text_sha256"], "left").drop(
        "text_sha256"
    )
    return materialize_distinct(
        joined.withColumn("first_copy", coalesce("first_copy", "doc_id"))
    )


def _get_shared_bucket_members(canonical_sketches: DataFrame) -> DataFrame:
    """Return members of multi-document buckets, with their summed bucket sizes as `centrality`."""
    members = canonical_sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(members.groupBy("bucket").count().filter("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    members = salted_join(members, shared_buckets, ["bucket"]).withColumn(
        "centrality", centrality
    )
    return materialize(members.drop("count"))


def _build_hub_member_pairs(members: DataFrame) -> DataFrame:
    """Return each distinct pair of a member and its `hub`, with the `buckets` that produced it."""
    hub = min_by("doc_id", struct(-col("centrality"), "n_shingles", "doc_id")).alias(
        "hub"
    )
    hubs = materialize(members.groupBy("bucket").agg(hub))
    spokes = salted_join(members, hubs, ["bucket"]).filter("doc_id != hub")
    return spokes.groupBy("doc_id", "n_shingles", "hub").agg(
        collect_set("bucket").alias("buckets")
    )


def _compared(
    spokes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add a `similar` flag to each member-hub pair, comparing exact shingles rather than hashes."""

    @arrow_udf("boolean")
    def is_similar(texts: pa.Array, hub_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=4)(
            lambda text: build_shingle_set(text, similarity.shingle_words)
        )
        pairs = (
            (get_shingles(a.as_py()), get_shingles(b.as_py()))
            for a, b in zip(texts, hub_texts)
        )
        return pa.array([similarity.holds(*pair) for pair in pairs])

    with_member_text = materialize(spokes.join(texts, "doc_id"))
    text_pairs = salted_join(with_member_text, texts.toDF("hub", "hub_text"), ["hub"])
    return materialize(
        text_pairs.select(
            *spokes.columns, is_similar("text", "hub_text").alias("similar")
        )
    )


def _assign_member_groups(spokes: DataFrame, groups: DataFrame) -> DataFrame:
    """Return non-hub bucket members with their `group`, flagged `stray` if it is not the hub's."""
    with_member_root = spokes.join(groups.toDF("doc_id", "root"), "doc_id", "left")
    return salted_join(
        with_member_root, groups.toDF("hub", "hub_root"), ["hub"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(root, doc_id) AS group",
        "n_shingles",
        "coalesce(root, doc_id) != coalesce(hub_root, hub) AS stray",
        "explode(buckets) AS bucket",
    )


def _merge_groups_via_unmatched(
    groups: DataFrame, spokes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge `groups` by connecting each unmatched member to all similar members of its buckets."""
    members = materialize(_assign_member_groups(spokes, groups))
    unresolved_buckets = _find_multi_group_buckets(
        members, F.min("n_shingles").alias("smallest")
    )
    if unresolved_buckets.isEmpty():
        return groups

    membership = struct("bucket", "n_shingles", "stray", "smallest")
    by_doc = salted_join(members, unresolved_buckets, ["bucket"]).groupBy(
        "doc_id", "group"
    )
    candidates = materialize(
        by_doc.agg(collect_list(membership).alias("seats")).join(texts, "doc_id")
    )
    may_match = similarity.reached(col("foreign"), col("n_shingles") + col("smallest"))
    members = (
        candidates.join(_count_cross_group_shingles(candidates, similarity), "doc_id")
        .select("doc_id", "group", inline("seats"))
        .filter(may_match)
    )
    tiles = _tiled(materialize(members)).join(
        candidates.select("doc_id", "text"), "doc_id"
    )
    id_type = dict(spokes.dtypes)["doc_id"]
    edges = materialize(
        tiles.groupBy("bucket", "tile").applyInArrow(
            lambda tile: _find_cross_group_edges(tile, similarity),
            f"node {id_type}, to {id_type}",
        )
    )
    return (
        groups if edges.isEmpty() else _merged(groups, find_connected_components(edges))
    )


def _merged(groups: DataFrame, new_roots: DataFrame) -> DataFrame:
    """Reassign the members and former root of each merged group to its new root."""
    joined = salted_join(groups, new_roots.toDF("to", "onward"), ["to"], "left")
    return joined.select("node", coalesce("onward", "to").alias("to")).union(new_roots)


def _find_multi_group_buckets(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the buckets whose members span multiple groups, with the given `aggregates`."""
    spans_groups = (F.min("group") != F.max("group")).alias("is_open")
    return materialize(
        members.groupBy("bucket").agg(spans_groups, *aggregates).filter("is_open")
    )


def _count_cross_group_shingles(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count each document's shingles that also occur in another group.

    The count is an upper bound on the document's overlap with any candidate outside its group.
    """

    def hash_shingle_sets(texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_shingles(texts, similarity.shingle_words)
        return lists_from_offsets(hashes.view(np.int64), offsets)

    shingle_sets = candidates.select(
        "doc_id",
        "group",
        apply_text_kernel(hash_shingle_sets, "array<bigint>").alias("set"),
    )
    shingles = materialize(shingle_sets).select(
        "doc_id", "group", explode("set").alias("shingle")
    )
    spans_groups = (F.min("group") != F.max("group")).alias("crosses")
    cross_group_shingles = materialize(
        shingles.groupBy("shingle").agg(spans_groups).filter("crosses")
    )
    matches = salted_join(shingles.drop("group"), cross_group_shingles, ["shingle"])
    return matches.groupBy("doc_id").agg(count("*").alias("foreign"))


def _tiled(members: DataFrame) -> DataFrame:
    """Replicate members into tiles for a blocked pairwise comparison within each bucket.

    There is one tile for each pairing of a block of unmatched members with a block of all members.
    """
    block_counts = _find_multi_group_buckets(
        members,
        expr(f"ceil(sum(n_shingles) / {BLOCK_SHINGLES}) AS across"),
        expr(f"ceil(sum(if(stray, n_shingles, 0)) / {BLOCK_SHINGLES}) AS down"),
    )
    member_tiles = (
        "transform(sequence(0, down - 1), i -> i * across + pmod(hash(doc_id), across))"
    )
    hub_tiles = (
        "transform(sequence(0, across - 1), j -> pmod(hash(doc_id), down) * across + j)"
    )
    tiles = f"if(stray, array_union({member_tiles}, {hub_tiles}), {member_tiles})"
    return salted_join(members, block_counts, ["bucket"]).selectExpr(
        "bucket", f"explode({tiles}) AS tile", "doc_id", "group", "stray"
    )


def _find_cross_group_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare each unmatched member with the rest of its tile and return edges that merge groups."""
    texts = tile["text"].combine_chunks()
    width = similarity.shingle_words
    hashes, offsets = hash_shingles(texts, width)
    unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    sizes = np.diff(offsets)
    groups = tile["group"].to_numpy().copy()
    edges = []
    for hub in np.flatnonzero(tile["stray"]):
        in_hub = np.zeros(len(unique_hashes), np.int32)
        in_hub[shingle_ids[offsets[hub] : offsets[hub + 1]]] = 1
        is_candidate = similarity.reached(
            row_sums(in_hub[shingle_ids], offsets), sizes + sizes[hub]
        )
        for member in np.flatnonzero(is_candidate & (groups != groups[hub])):
            shingle_sets = (
                build_shingle_set(texts[row].as_py(), width) for row in (member, hub)
            )
            if groups[member] != groups[hub] and similarity.holds(*shingle_sets):
                groups[groups == groups[hub]] = groups[member]
                edges.append((member, hub))
    endpoints = tile["group"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"node": endpoints[:, 0], "to": endpoints[:, 1]})
