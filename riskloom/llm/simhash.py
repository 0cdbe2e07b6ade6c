"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and sharded BK-trees."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.functions.literals import array_literal
from riskloom.llm.batches import Batches, Columns, map_batches, apply_text_udf
from riskloom.llm.bk_tree import BITS, BkTree
from riskloom.llm.components import (
    EDGE_COLUMNS,
    connected_components,
    reduce_to_star_edges,
)
from riskloom.llm.documents import (
    select_representatives,
    filter_to_representatives,
    materialize_with_row_ids,
    row_key,
    select_id_and_text,
)
from riskloom.llm.lookups import Lookup
from riskloom.sources.workspace import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
HASH_SEED = 42

TREE_NODES = 2048
BYTES_PER_NODE = 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the fingerprint as a signed integer. A bit is set if it is set in more than half of the shingle hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle counts as one shingle; a text with no words gives 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tree_nodes: int = TREE_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``group_size``, ``kept`` and ``row_key`` for each row.

    Rows are connected if their fingerprints differ in at most ``radius`` bits. ``component_id`` is the minimum id
    in the connected component, and is null only if all its ids are null. Exactly one row with that id is kept.
    Texts with no words have fingerprint 0, which is matched like any other. ``tree_nodes`` does not affect the result.
    """
    fingerprint = apply_text_udf(
        docs.sparkSession,
        partial(simhash, shingle_words=shingle_words),
        "long",
        F.col("text"),
    )
    fingerprints = materialize_with_row_ids(
        select_id_and_text(docs).select(
            "doc_id", row_key(), fingerprint.alias("fingerprint")
        ),
        "fingerprints",
    )
    components = connected_components(
        link_fingerprints(fingerprints, radius, tree_nodes)
    )
    with_components = components.renamed(node="fingerprint").join(
        fingerprints, ["fingerprint"], "left"
    )
    flagged = select_representatives(
        with_components.withColumn("leader", F.coalesce("leader", "fingerprint")),
        ["leader"],
    )
    return flagged.selectExpr(
        "doc_id",
        "fingerprint",
        "keep_id AS component_id",
        "group_size",
        "kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all their columns."""
    return filter_to_representatives(
        docs, find_near_duplicates(docs, shingle_words, radius)
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tree_nodes: int = TREE_NODES
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connectivity as all ``fingerprint`` pairs within ``radius`` bits.

    One BK-tree is built per shard of distinct fingerprints. The trees are broadcast to the probes if their measured
    size allows it, and otherwise joined to them by shard. A shard emits fewer edges than it has fingerprints.
    """

    def build_trees(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            trees = [BkTree.of(probes.values.to_numpy()) for probes in batch["probes"]]
            yield {
                "shard": batch["shard"],
                "nodes": [t.nodes for t in trees],
                "edges": [t.edges for t in trees],
            }

    def search_trees(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for shard in zip(batch["probes"], batch["nodes"], batch["edges"]):
                probes, nodes, edges = (column.values.to_numpy() for column in shard)
                yield dict(
                    zip(
                        EDGE_COLUMNS,
                        reduce_to_star_edges(
                            *BkTree(nodes, edges).search(probes, radius)
                        ),
                    )
                )

    distinct_fingerprints = Lookup.store(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    shards = _assign_to_shards(distinct_fingerprints, radius, tree_nodes).groupBy(
        "shard"
    )
    probes = shards.agg(F.collect_set("fingerprint").alias("probes"))
    trees_df = map_batches(
        probes, build_trees, "shard long, nodes array<long>, edges array<long>"
    )
    trees = Lookup.store(trees_df, "trees", F.size("nodes") * BYTES_PER_NODE)
    return map_batches(
        trees.join(probes, ["shard"]), search_trees, "one long, other long"
    )


def _assign_to_shards(
    distinct_fingerprints: Lookup, radius: int, tree_nodes: int
) -> DataFrame:
    """Replicate fingerprints to shards of about ``tree_nodes`` rows so any pair within ``radius`` bits shares a shard.

    If the bits are split into ``radius + 1`` blocks, such a pair matches on at least one, so each block is a bucket
    key. The same holds for the remaining bits within an oversized bucket, which is split again until it fits a tree.
    """
    pending, counts_by_mask = distinct_fingerprints.table.withColumn(
        "parent", F.lit(0).cast("long")
    ), {0: distinct_fingerprints.n_rows}
    assignments = []
    n_assignments = distinct_fingerprints.n_rows
    while counts_by_mask:
        n_assignments += radius * sum(counts_by_mask.values())
        child_masks = array_literal(
            (_refine_mask(parent, radius + 1) for parent in counts_by_mask),
            "array<long>",
        )
        masks = F.map_from_arrays(array_literal(counts_by_mask, "long"), child_masks)[
            F.col("parent")
        ]
        bucketed = pending.withColumn("mask", F.explode(masks))
        bucketed = bucketed.withColumn(
            "agreed", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_sizes = (
            bucketed.where(F.bit_count("mask") < BITS - radius)
            .groupBy("mask", "agreed")
            .count()
        )
        oversized_buckets = Lookup.store(
            bucket_sizes.where(F.col("count") > tree_nodes), "crowded-buckets"
        )
        assignments.append(
            oversized_buckets.join(bucketed, ["mask", "agreed"], "left_anti")
            if oversized_buckets.n_rows
            else bucketed
        )
        if not oversized_buckets.n_rows:
            break
        counts_by_mask = dict(
            oversized_buckets.table.groupBy("mask").sum("count").collect()
        )
        rows_to_split = oversized_buckets.join(
            bucketed, ["mask", "agreed"], "left_semi"
        ).selectExpr("fingerprint", "mask AS parent")
        pending = materialize(rows_to_split, "crowded-fingerprints")
    shard = F.pmod(F.xxhash64("mask", "agreed"), n_assignments // tree_nodes + 1)
    return reduce(DataFrame.unionByName, assignments).select(
        shard.alias("shard"), "fingerprint"
    )


def _refine_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits of ``mask`` into ``n_blocks`` and return ``mask`` ORed with each, as signed 64-bit integers."""
    bits = np.int64(1) << np.arange(BITS)
    return [
        mask | int(np.bitwise_or.reduce(block))
        for block in np.array_split(bits[bits & mask == 0], n_blocks)
    ]
