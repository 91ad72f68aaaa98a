"""Group near-duplicate documents using LSH banding over HyperMinHash sketches.

Documents with identical shingle sets are first collapsed into one node, so copies add no further
cost. Nodes that match in a band share a bucket. Each is compared with its bucket's pivot, which
connects most groups at linear cost. All pairs in a bucket that are still unconnected are then
compared in tiles. Bucket sizes are not capped, and every edge is verified against the full sets.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import connected_components
from streamlens.llm.dedup.hyperminhash import Banding, sketch
from streamlens.llm.dedup.tiles import find_verified_edges
from streamlens.llm.frames import (
    Store,
    with_join_hint,
    only,
    scratch_tables,
    sparse_join,
    materialize,
    text_hash,
    exclude_documents,
)
from streamlens.llm.texts import Ragged, hashed_words, map_texts, window_hashes

# Each side of a tile holds about BLOCK_SETS sets, or fewer if they exceed ORDINARY_SHINGLES in size.
BLOCK_SETS = 256
ORDINARY_SHINGLES = 4096


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_chance: float = 1e-5,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each text becomes a set of ``shingle_words``-word shingles, with A to Z lower-cased; a shorter
    text becomes a single shingle. Two texts are linked if the Jaccard similarity of their sets is at
    least ``similarity``. Banding has a false negative rate of about ``miss_chance`` at that
    threshold, and far lower above it. ``component_id`` is the smallest id in the connected component.

    Null, empty and blank texts are never linked. Rows that share a ``doc_id`` are each evaluated
    on their own text. ``component_id`` is null only if the component has no non-null id. If rows
    tie for the smallest id, ``is_leader`` marks the text with the smallest ``text_hash``.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need a word, and the similarity must be above 0 and at most 1"
        )
    banding = Banding.for_similarity(similarity, miss_chance)
    texts = documents.select("doc_id", "text")
    with scratch_tables(documents.sparkSession, "near-duplicates") as store:
        sketched = texts.select(
            "doc_id", text_hash(), _compute_sketch(shingle_words, banding).alias("of")
        )
        doc_sketches = store(sketched.select("doc_id", "text_hash", "of.*"))
        nodes = store(_deduplicate_sets(doc_sketches))
        members = store(_find_bucket_members(nodes, store))
        candidate_ids = with_join_hint(store(members.select("node").distinct()))
        candidates = store(nodes.join(candidate_ids, "node"))
        candidate_sets = store(
            _compute_candidate_sets(texts, candidates, shingle_words)
        )

        earliest_member = F.min(F.struct("doc_id", "node"))
        pivots = store(
            members.groupBy("bucket").agg(earliest_member.node.alias("pivot"))
        )
        non_pivots = store(
            members.join(with_join_hint(pivots), "bucket").filter("node != pivot")
        )
        pivot_edges = find_verified_edges(
            _build_pivot_tiles(non_pivots, candidates), candidate_sets, similarity
        )
        components = connected_components(pivot_edges, store)

        tiles = _build_cross_component_tiles(non_pivots, components, candidates, store)
        cross_component_edges = store(
            find_verified_edges(tiles, candidate_sets, similarity)
        )
        if not cross_component_edges.isEmpty():
            components = connected_components(
                cross_component_edges.union(components), store
            )
        return materialize(
            _build_dedup_results(doc_sketches, nodes, components, store),
            "near-duplicate-groups",
        )


def drop_near_duplicates(documents: DataFrame, **dedup_options) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the smallest ``doc_id`` is kept. Rows with the same id and text are deduplicated.
    """
    groups = near_duplicate_groups(documents, **dedup_options)
    row_counts = groups.groupBy("doc_id", "text_hash", "is_leader").count()
    duplicates = materialize(
        row_counts.filter("count > 1 OR NOT is_leader"), "near-duplicates"
    )
    unique_docs = exclude_documents(documents, duplicates)
    duplicated_leaders = duplicates.filter("is_leader")
    if duplicated_leaders.isEmpty():
        return unique_docs
    return unique_docs.union(
        only(documents, duplicated_leaders).dropDuplicates(["doc_id", "text"])
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    shingles = window_hashes(hashed_words(texts), shingle_words)
    for text_shingles in shingles.lists():
        text_shingles.sort()
    is_new = np.ones(len(shingles.values) + 1, bool)
    is_new[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_new[shingles.offsets] = True
    positions = np.flatnonzero(is_new)
    return Ragged(
        shingles.values[positions[:-1]], np.searchsorted(positions, shingles.offsets)
    )


def _compute_sketch(shingle_words: int, banding: Banding) -> Column:
    def to_ragged(matrix: np.ndarray) -> Ragged:
        return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        registers = sketch(sets)
        columns = {
            "node": pa.array(map(xxhash.xxh3_128_digest, sets.lists()), pa.binary()),
            "n_shingles": sets.sizes(),
            "registers": to_ragged(registers).to_binary(),
            "bands": to_ragged(banding.keys(registers)).to_lists(),
        }
        return pa.record_batch(columns).to_struct_array()

    fields = "node: binary, n_shingles: long, registers: binary, bands: array<long>"
    return map_texts("text", sketch_batch, f"struct<{fields}>")


def _deduplicate_sets(doc_sketches: DataFrame) -> DataFrame:
    """Return one row per shingle set, with its sketch and representative document (``leader``)."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    return (
        doc_sketches.filter(F.col("n_shingles") > 0)
        .groupBy("node")
        .agg(
            F.min(sort_key).alias("leader"),
            F.count("*").alias("n_rows"),
            *(
                F.first(name).alias(name)
                for name in ("n_shingles", "registers", "bands")
            ),
        )
    )


def _find_bucket_members(nodes: DataFrame, store: Store) -> DataFrame:
    """Return the members of every bucket that contains more than one node."""
    entries = nodes.select(
        "node",
        "leader.doc_id",
        "n_shingles",
        F.posexplode("bands").alias("band", "bucket"),
    )
    shared_buckets = store(
        entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return sparse_join(entries, shared_buckets, "bucket")


def _compute_candidate_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batch(text_batch: pa.Array) -> pa.Array:
        sets = shingle_sets(text_batch, shingle_words)
        nodes = pa.array(map(xxhash.xxh3_128_digest, sets.lists()), pa.binary())
        return pa.record_batch(
            {"node": nodes, "shingles": sets.to_binary()}
        ).to_struct_array()

    candidate_texts = (
        only(texts, candidates.select("leader.*")).select("text").distinct()
    )
    shingle_struct = map_texts(
        "text", shingle_batch, "struct<node: binary, shingles: binary>"
    )
    return candidate_texts.select(shingle_struct.alias("set")).select("set.*")


def _member_struct(group_col: str) -> Column:
    return F.struct(
        "node", F.col(group_col).alias("group"), "n_shingles", "registers", "bands"
    )


def _build_pivot_tiles(non_pivots: DataFrame, candidates: DataFrame) -> DataFrame:
    singleton_blocks = candidates.select("node", F.array(_member_struct("node"))).hint(
        "merge"
    )
    return (
        non_pivots.select("pivot", "node")
        .distinct()
        .join(singleton_blocks.toDF("pivot", "left"), "pivot")
        .join(singleton_blocks.toDF("node", "right"), "node")
        .select(
            F.concat("pivot", "node").alias("tile"),
            F.lit(0).alias("band"),
            "left",
            "right",
        )
    )


def _build_cross_component_tiles(
    non_pivots: DataFrame, components: DataFrame, candidates: DataFrame, store: Store
) -> DataFrame:
    """Build tiles covering every pair of nodes that share a bucket but not a component.

    A bucket's largest component gets dedicated blocks that are never compared with each other, so
    a huge component with only a few other nodes in its bucket takes linear time.
    """
    weighted_members = store(
        non_pivots.join(with_join_hint(components), "node", "left").select(
            "bucket",
            "band",
            "node",
            F.coalesce("component", "node").alias("component"),
            F.greatest("n_shingles", F.lit(ORDINARY_SHINGLES)).alias("weight"),
        )
    )
    largest = F.max(F.struct("weight", "component"))
    block_weight = BLOCK_SETS * ORDINARY_SHINGLES
    bucket_layouts = store(
        weighted_members.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            largest.component.alias("largest"),
            F.ceil(largest.weight / block_weight).alias("n_inner"),
            F.ceil((F.sum("weight") - largest.weight) / block_weight).alias("n_outer"),
        )
        .filter(F.col("n_outer") > 0)
    )
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    node_hash = F.xxhash64("node")
    block_id = F.when(
        F.col("component") == F.col("largest"), n_outer + F.pmod(node_hash, n_inner)
    )
    blocks = store(
        weighted_members.join(with_join_hint(bucket_layouts), "bucket")
        .join(candidates.hint("merge"), "node")
        .withColumn("block", block_id.otherwise(F.pmod(node_hash, n_outer)))
        .groupBy("bucket", "block", "band", "n_inner", "n_outer")
        .agg(F.collect_list(_member_struct("component")).alias("members"))
    )
    left_blocks = blocks.filter(F.col("block") < n_outer).withColumn(
        "other", F.explode(F.sequence("block", n_outer + n_inner - 1))
    )
    right_blocks = blocks.select(
        "bucket", F.col("block").alias("other"), F.col("members").alias("right")
    )
    return left_blocks.join(right_blocks.hint("merge"), ["bucket", "other"]).select(
        F.concat_ws(" ", "bucket", "block", "other").cast("binary").alias("tile"),
        "band",
        F.col("members").alias("left"),
        "right",
    )


def _build_dedup_results(
    doc_sketches: DataFrame, nodes: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    duplicate_nodes = store(
        nodes.select("node", "leader", "n_rows")
        .join(with_join_hint(components), "node", "left")
        .filter((F.col("n_rows") > 1) | F.col("component").isNotNull())
        .select("node", "leader", F.coalesce("component", "node").alias("component"))
    )
    component_leaders = store(
        duplicate_nodes.groupBy("component").agg(F.min("leader").alias("leader"))
    )
    node_leaders = store(
        duplicate_nodes.drop("leader")
        .join(with_join_hint(component_leaders), "component")
        .drop("component")
    )
    component_id = F.coalesce("leader.doc_id", "doc_id")
    is_kept = F.col("doc_id").eqNullSafe(component_id)
    return doc_sketches.join(with_join_hint(node_leaders), "node", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
        "text_hash",
        (
            is_kept
            & (F.coalesce("leader.text_hash", "text_hash") == doc_sketches.text_hash)
        ).alias("is_leader"),
    )
