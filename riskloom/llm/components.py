"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.lookups import Lookup
from riskloom.sources.workspace import materialize

EDGE_COLUMNS = ("one", "other")


def reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one star per component, preserving connectivity with fewer edges than nodes."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = nodes != nodes[root]
    return nodes[is_leaf], nodes[root[is_leaf]]


def connected_components(edges: DataFrame) -> Lookup:
    """Map each ``node`` in the ``one`` and ``other`` columns of ``edges`` to the ``leader`` of its component.

    Each iteration contracts every node into the lowest-hashed node in its neighbourhood. The number of iterations
    is logarithmic in the component size, even for a chain, and no task ever holds an entire component.
    """
    pairs = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("near"))
        for src in EDGE_COLUMNS
        for dst in EDGE_COLUMNS
    ]
    neighbours = F.inline(F.array(*pairs))
    leader = F.min_by("near", F.xxhash64("near")).alias("leader")
    edges = materialize(edges, "links")
    contractions = []
    while not contractions or not edges.isEmpty():
        leaders = Lookup.store(
            edges.select(neighbours).groupBy("node").agg(leader), "leaders"
        )
        contractions.append(leaders)
        for column in EDGE_COLUMNS:
            edges = (
                leaders.renamed(node=column)
                .join(edges, [column])
                .drop(column)
                .withColumnRenamed("leader", column)
            )
        remaining = (
            edges.where("one != other")
            .select(F.least(*EDGE_COLUMNS), F.greatest(*EDGE_COLUMNS))
            .toDF(*EDGE_COLUMNS)
        )
        edges = materialize(remaining.distinct(), "links")

    components = contractions.pop()
    for contraction in reversed(contractions):
        joined = components.renamed(node="leader", leader="last").join(
            contraction.table, ["leader"], "left"
        )
        components = Lookup.store(
            joined.select("node", F.coalesce("last", "leader").alias("leader")),
            "components",
        )
    return components
