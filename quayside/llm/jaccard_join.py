"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Links (similar pairs) are found by dual traversal of signature trees (`signature_tree`). A single tree
over the corpus would saturate its bitmaps and not fit in a task, so Spark first partitions the sets
into blocks without losing any links:

1. Identical sets are deduplicated into one node. Nodes with no shared partition signature are pruned.
2. A small group of nodes that share signatures is used directly as a block.
3. Nodes with signatures shared outside such a group use prefix filtering: similar sets share one of
   their rarest shingles, and the smallest node id with that shingle is the block id. Each pair is
   assigned to its first common block.
4. In a large group of near duplicates, sets close to the consensus are guaranteed to link and are
   counted in bulk.
5. A large block is split into chunks, and each task compares the trees of two chunks (a tile).

Tasks return one row per linked set, never pairs. Exact duplicates and dense clusters take linear time.
Only n sets with pairwise similarity near the threshold take O(n^2) bit operations, spread over tasks.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quayside.llm import arrays, corpus
from quayside.llm.components import connected_components
from quayside.llm.corpus import hint_shuffle_join, store
from quayside.llm.shingles import (
    match_signatures,
    compute_partition_signatures,
    build_shingle_sets,
)
from quayside.llm.signature_tree import TokenSets, meets_jaccard_threshold
from quayside.scratch import frees_scratch

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
CHUNK_SHINGLES = 400_000

_SET_KEY_COLUMNS = ["set_hash", "set_check"]
_LINKS_SCHEMA = "node long, root long, partners long"
# Each set counts as at least this many shingles, which also bounds the number of sets per chunk.
_MIN_SET_WEIGHT = 400


@frees_scratch
def jaccard_components(
    docs: DataFrame,
    *,
    words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` (count of other linked rows) per document.

    A text's shingles are its distinct sequences of `words` words, with A-Z lower-cased and words split
    on ASCII whitespace; a shorter text is one shingle. Shingles are compared by 64-bit hash. Two
    documents link if their intersection is at least `percent` of their union. `component_id` is the
    smallest `doc_id` in the document's connected component. `chunk_shingles` does not affect results.

    Null texts and texts without words have empty sets and no links. Duplicate rows link like any other
    copies, and each gets an output row. `component_id` is null only if all ids in the component are
    null. Other columns are dropped.
    """
    return _cluster_documents(docs, words, percent, chunk_shingles).select(
        "document.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    )


@frees_scratch
def drop_near_duplicates(
    docs: DataFrame,
    *,
    words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Keep the first row of each of the `jaccard_components`, with all columns and no duplicate rows."""
    clustered = _cluster_documents(docs, words, percent, chunk_shingles)
    duplicates = store(
        clustered.filter(F.col("document") != F.col("first")).select("document")
    )
    dedup_window = Window.partitionBy("document").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    return (
        corpus.pack_rows_with_key(docs)
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter(F.col("repeat") == 1)
        .join(
            hint_shuffle_join(duplicates.withColumn("goes", F.lit(True))),
            "document",
            "left",
        )
        .filter(F.col("goes").isNull())
        .select("row.*")
    )


@frees_scratch
def _cluster_documents(
    docs: DataFrame, words: int, percent: int, chunk_shingles: int
) -> DataFrame:
    """Return each row's `document`, `n_shingles`, `n_links` and the `first` document of its component."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be positive, and percent from 1 to 100.")
    profiles, nodes = _build_nodes(docs, words, percent)
    sets = _build_shingle_sets(docs, nodes.filter(F.col("matches") > 0), words, percent)
    links = _find_links(sets, percent, chunk_shingles)

    components = connected_components(links.select("node", "root"))
    link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    linked_nodes = store(
        link_counts.join(hint_shuffle_join(components), "node").join(
            hint_shuffle_join(nodes), "node"
        )
    )
    representatives = store(
        linked_nodes.groupBy("component").agg(_first_document().alias("first"))
    )
    labelled = linked_nodes.join(
        hint_shuffle_join(representatives), "component"
    ).select("node", "first", "partners")
    set_results = store(
        nodes.join(hint_shuffle_join(labelled), "node", "left").select(
            *_SET_KEY_COLUMNS,
            F.coalesce("first", "document").alias("first"),
            (F.col("rows") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
        )
    )
    return profiles.join(
        hint_shuffle_join(set_results), _SET_KEY_COLUMNS, "left"
    ).select(
        "document",
        "n_shingles",
        F.coalesce("first", "document").alias("first"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


@frees_scratch
def _build_nodes(
    docs: DataFrame, words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set digest, and one `node` per distinct set, with `matches` set for link candidates."""

    def profile_texts(texts: pa.Array) -> pa.Array:
        hashes, offsets = build_shingle_sets(texts, words)
        digests = arrays.row_sums(hashes, offsets)
        shares_signature, signatures, signature_offsets = match_signatures(
            *compute_partition_signatures(hashes, offsets, percent), digests
        )
        return arrays.to_struct_array(
            n_shingles=np.diff(offsets),
            set_hash=digests.view(np.int64),
            set_check=arrays.row_sums(arrays.mix64(hashes), offsets).view(np.int64),
            shares=shares_signature,
            signatures=arrays.to_list_array(
                signatures.view(np.int64), signature_offsets
            ),
        )

    profile_schema = "n_shingles long, set_hash long, set_check long, shares boolean, signatures array<long>"
    profiled = docs.select(
        corpus.document_key(),
        arrays.map_texts(profile_texts, F.col("text"), profile_schema).alias("profile"),
    )
    profiles = store(profiled.select("document", "profile.*"))

    set_signatures = profiles.select(
        "set_hash", F.explode("signatures").alias("signature")
    )
    # However many sets share a signature, its window partition gets only one row per batch of texts.
    signature_window = Window.partitionBy("signature")
    is_shared = F.min("set_hash").over(signature_window) != F.max("set_hash").over(
        signature_window
    )
    candidates = (
        profiles.select("set_hash", "shares")
        .union(set_signatures.select("set_hash", is_shared))
        .filter("shares")
    )
    match_counts = candidates.groupBy("set_hash").agg(F.count("*").alias("matches"))
    nodes = (
        profiles.filter(F.col("n_shingles") > 0)
        .groupBy(_SET_KEY_COLUMNS)
        .agg(_first_document().alias("document"), F.count("*").alias("rows"))
        .join(hint_shuffle_join(match_counts), "set_hash", "left")
        .withColumn("node", F.monotonically_increasing_id())
    )
    return store(profiles.drop("shares", "signatures")), store(nodes)


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, words: int, percent: int
) -> DataFrame:
    def shingle_texts(texts: pa.Array) -> pa.Array:
        hashes, offsets = build_shingle_sets(texts, words)
        signatures, signature_offsets = compute_partition_signatures(
            hashes, offsets, percent
        )
        return arrays.to_struct_array(
            shingles=arrays.to_list_array(hashes.view(np.int64), offsets),
            signatures=arrays.to_list_array(
                signatures.view(np.int64), signature_offsets
            ),
        )

    # Deduplicate on the join key from `nodes`: Spark does not need to cast it, which avoids another shuffle.
    texts = (
        hint_shuffle_join(nodes)
        .join(docs.select(corpus.document_key(), "text"), "document")
        .dropDuplicates(["document"])
    )
    hashed = arrays.map_texts(
        shingle_texts, F.col("text"), "shingles array<long>, signatures array<long>"
    )
    return store(
        texts.withColumn("hashed", hashed).select("node", "rows", "hashed.*"),
        corpus.BLOOM_FILTER_JOIN_CONF,
    )


@frees_scratch
def _find_links(sets: DataFrame, percent: int, chunk_shingles: int) -> DataFrame:
    """Return edges from each `node` to a reachable `root`; a node's `partners` sum to its linked row count."""
    blocks = _assign_blocks(sets, percent, chunk_shingles)
    sets = sets.drop("signatures")
    cliques = _find_cliques(sets, blocks, percent, chunk_shingles)
    tile_links = _group_into_tiles(sets, blocks, cliques, chunk_shingles).applyInArrow(
        _tile_linker(percent), _LINKS_SCHEMA
    )
    return store(tile_links.unionByName(cliques))


@frees_scratch
def _assign_blocks(sets: DataFrame, percent: int, chunk_shingles: int) -> DataFrame:
    """Return each node's `size` and sorted `blocks`, such that any two linked nodes share a block."""
    primary_blocks = _assign_primary_blocks(sets, chunk_shingles)
    open_sets = (
        hint_shuffle_join(primary_blocks.filter(F.col("open_blocks") > 0))
        .join(sets, "node")
        .select("node", "shingles")
    )
    prefix_blocks = _find_shared_blocks(
        _explode_prefix_shingles(
            store(open_sets, corpus.BLOOM_FILTER_JOIN_CONF), percent
        ),
        "shingle",
    )
    return store(
        prefix_blocks.unionByName(
            primary_blocks.dropna(subset=["block"]).drop("open_blocks")
        )
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_set("block")).alias("blocks"))
    )


@frees_scratch
def _assign_primary_blocks(sets: DataFrame, chunk_shingles: int) -> DataFrame:
    """Return each node's `size`, its primary `block` (null unless closed) and its number of `open_blocks`.

    Shared signatures define blocks, and a node's first block is its primary block (`home`). A block is
    closed if it fits in a chunk and all its nodes have the same primary block. Similar sets share a
    signature, so either they have the same closed primary block, or both are in an open block.
    """
    memberships = store(
        _find_shared_blocks(_held(sets, "signatures", "signature"), "signature")
        .groupBy("node", "size")
        .agg(F.collect_set("block").alias("blocks"))
        .select("node", "size", F.array_min("blocks").alias("home"), "blocks")
        .select("node", "size", "home", F.explode("blocks").alias("block"))
    )
    is_open = (F.min("home") != F.max("home")) | (
        _sum_set_weights(chunk_shingles) > chunk_shingles
    )
    closed_primary_block = F.when(
        (F.col("block") == F.col("home")) & ~F.col("is_open"), F.col("home")
    )
    return store(
        memberships.join(
            hint_shuffle_join(
                store(memberships.groupBy("block").agg(is_open.alias("is_open")))
            ),
            "block",
        )
        .groupBy("node", "size")
        .agg(
            F.max(closed_primary_block).alias("block"),
            F.count_if("is_open").alias("open_blocks"),
        )
    )


@frees_scratch
def _explode_prefix_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Return a row for each of a node's rarest shingles; two similar sets share at least one of these."""
    node_shingles = _held(sets, "shingles", "shingle")
    shingle_counts = store(
        node_shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    # The prefix excludes the `min_overlap` - 1 most frequent shingles and any that occur in only one set.
    min_overlap = F.ceil(F.col("size").cast("long") * percent / 100)
    prefix = F.slice(
        F.sort_array("shared"),
        1,
        F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int"),
    )
    return store(
        node_shingles.join(hint_shuffle_join(shingle_counts), "shingle")
        .groupBy("node", "size")
        .agg(F.collect_list(F.struct("count", "shingle")).alias("shared"))
        .select("node", "size", F.explode(prefix["shingle"]).alias("shingle"))
    )


def _held(sets: DataFrame, array_col: str, item_col: str) -> DataFrame:
    """Explode `array_col` into `item_col`, keeping the `node` and the `size` of its shingle set."""
    with_size = sets.select("node", F.size("shingles").alias("size"), array_col)
    return with_size.select("node", "size", F.explode(array_col).alias(item_col))


def _find_shared_blocks(node_items: DataFrame, item_col: str) -> DataFrame:
    """Return a row per node and shared `item_col` value; `block` is the smallest node id with that value."""
    item_blocks = node_items.groupBy(item_col).agg(
        F.min("node").alias("block"), F.count("*").alias("nodes")
    )
    return node_items.join(
        hint_shuffle_join(store(item_blocks.filter(F.col("nodes") > 1))), item_col
    ).select("node", "size", "block")


@frees_scratch
def _find_cliques(
    sets: DataFrame, blocks: DataFrame, percent: int, chunk_shingles: int
) -> DataFrame:
    """Find cliques, returning each member `node`, its clique's `root` and its `partners` in the clique.

    Nodes are grouped by their first block. For each group larger than a chunk, the consensus is the set
    of shingles that most members contain. Jaccard distance is a metric, so all sets within half the
    allowed distance of the consensus are within the allowed distance of each other.
    """
    first_blocks = blocks.select("node", "size", F.col("blocks")[0].alias("home"))
    group_sizes = first_blocks.groupBy("home").agg(
        F.count("*").alias("members"), _sum_set_weights(chunk_shingles).alias("weight")
    )
    large_groups = store(group_sizes.filter(F.col("weight") > chunk_shingles))
    if large_groups.isEmpty():
        return sets.limit(0).select(
            "node", F.col("node").alias("root"), F.col("rows").alias("partners")
        )

    members = store(first_blocks.join(hint_shuffle_join(large_groups), "home")).join(
        hint_shuffle_join(sets), "node"
    )
    member_shingles = members.withColumn("shingle", F.explode("shingles"))
    shingle_counts = member_shingles.groupBy("home", "members", "shingle").count()
    consensus = store(
        shingle_counts.filter(2 * F.col("count") > F.col("members")).select(
            "home", "shingle"
        )
    )
    consensus_sizes = store(consensus.groupBy("home").agg(F.count("*").alias("centre")))
    overlaps = member_shingles.join(
        hint_shuffle_join(consensus), ["home", "shingle"], "left_semi"
    ).groupBy("home", "node", "size", "rows")
    union_size = F.col("size") + F.col("centre") - F.col("count")
    is_near_consensus = 200 * F.col("count") >= (100 + percent) * union_size
    clique_members = store(
        overlaps.count()
        .join(hint_shuffle_join(consensus_sizes), "home")
        .filter(is_near_consensus)
    )
    clique_totals = store(
        clique_members.groupBy("home").agg(
            F.min("node").alias("root"), F.sum("rows").alias("total")
        )
    )
    link_count = (F.col("total") - F.col("rows")).alias("partners")
    return store(
        clique_members.join(hint_shuffle_join(clique_totals), "home").select(
            "node", "root", link_count
        )
    )


def _group_into_tiles(
    sets: DataFrame, blocks: DataFrame, cliques: DataFrame, chunk_shingles: int
) -> GroupedData:
    """Group sets by block and chunk pair.

    `settled` lists the earlier blocks and the clique in which a node's links are already counted.
    A block's largest clique gets dedicated chunks, which are paired only with the remaining chunks.
    """
    earlier_blocks = F.slice("blocks", 1, F.col("index"))
    clique_id = -1 - F.col("root")
    memberships = store(
        blocks.join(hint_shuffle_join(cliques), "node", "left")
        .select("*", F.posexplode("blocks").alias("index", "block"))
        .withColumn(
            "settled", F.array_compact(F.array_append(earlier_blocks, clique_id))
        )
        .select("node", "size", "block", "root", "settled")
    )
    largest_clique = F.max(
        F.when(F.col("root").isNotNull(), F.struct("weight", "root"))
    )
    largest_clique_weight = F.coalesce(largest_clique["weight"], F.lit(0))
    chunk_layouts = store(
        memberships.groupBy("block", "root")
        .agg(_sum_set_weights(chunk_shingles).alias("weight"))
        .groupBy("block")
        .agg(
            largest_clique["root"].alias("largest"),
            F.ceil(largest_clique_weight / chunk_shingles).alias("clique_chunks"),
            F.ceil((F.sum("weight") - largest_clique_weight) / chunk_shingles).alias(
                "other_chunks"
            ),
        )
    )
    in_largest_clique = F.col("root") == F.col("largest")
    node_hash = F.xxhash64("node")
    chunk = F.when(
        in_largest_clique, -1 - F.pmod(node_hash, "clique_chunks")
    ).otherwise(F.pmod(node_hash, "other_chunks"))
    first_paired_chunk = F.when(in_largest_clique, 0).otherwise(-F.col("clique_chunks"))
    return (
        memberships.join(
            hint_shuffle_join(chunk_layouts.filter(F.col("other_chunks") > 0)), "block"
        )
        .join(hint_shuffle_join(sets), "node")
        .withColumn("chunk", chunk)
        .withColumn(
            "other",
            F.explode(F.sequence(first_paired_chunk, F.col("other_chunks") - 1)),
        )
        .withColumns(
            {"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}
        )
        .groupBy("block", "low", "high")
    )


def _sum_set_weights(chunk_shingles: int) -> Column:
    """Sum the chunk capacity that sets use, in shingles. Each set's weight is capped at one chunk."""
    return F.sum(
        F.least(F.greatest("size", F.lit(_MIN_SET_WEIGHT)), F.lit(chunk_shingles))
    )


def _tile_linker(percent: int) -> Callable[[pa.Table], pa.Table]:
    def link_tile(tile: pa.Table) -> pa.Table:
        """Return each linked `node`, its component's `root` in the tile and its linked row count (`partners`)."""
        nodes, row_counts, chunk, low, high = (
            tile[name].to_numpy() for name in ("node", "rows", "chunk", "low", "high")
        )
        sets, settled = (
            TokenSets(*arrays.flatten_lists(tile[name].combine_chunks()))
            for name in ("shingles", "settled")
        )
        left = np.flatnonzero(chunk == low)
        right = np.flatnonzero(chunk == high)
        roots = np.arange(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        if len(left) and len(right):
            for src, dst, verified in sets.similar_pairs(
                left, None if low[0] == high[0] else right, percent
            ):
                is_new_link = settled.overlaps(src, dst) == 0
                unverified = np.flatnonzero(is_new_link & ~verified)
                size_sums = sets.sizes[src[unverified]] + sets.sizes[dst[unverified]]
                is_new_link[unverified] = meets_jaccard_threshold(
                    percent, sets.overlaps(src[unverified], dst[unverified]), size_sums
                )
                src, dst = src[is_new_link], dst[is_new_link]
                np.add.at(link_counts, src, row_counts[dst])
                np.add.at(link_counts, dst, row_counts[src])
                roots = _union_roots(roots, src, dst)
        has_links = link_counts > 0
        return pa.table(
            {
                "node": nodes[has_links],
                "root": nodes[roots[has_links]],
                "partners": link_counts[has_links],
            }
        )

    return link_tile


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run vectorised union-find: attach the larger root of each pair to the smaller, then compress paths."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _first_document() -> Column:
    """Return an aggregate that selects the `document` with the smallest id, with null ids last."""
    return F.min(F.struct(F.col("document.doc_id").isNull(), "document"))["document"]
