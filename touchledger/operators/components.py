"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step reconnects nodes to
smaller nodes without adding edges, until every component is a star centred on its minimum node. A path graph
converges in a logarithmic number of steps, and no step collects all of a node's neighbours in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.ordered import OVERALL, OrderedGroups
from touchledger.operators.skew import SkewedGroups
from touchledger.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component`, the minimum node connected to it.

    Edges are undirected. Nodes that have only self-loops are excluded.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("other"),
    )
    edges = materialize(
        oriented_edges.where(F.col("node") != F.col("other")).distinct()
    )
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        if _is_star_forest(symmetric_edges):
            roots = edges.select("other", "other").distinct()
            return edges.union(roots).toDF("node", "component")
        skewed_groups = SkewedGroups.find(symmetric_edges, ["node"])
        edges = materialize(
            _small_star(_large_star(symmetric_edges, skewed_groups), skewed_groups)
        )


def _is_star_forest(symmetric_edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = symmetric_edges.groupBy("node").agg(
        F.count("*").alias("neighbours"),
        F.count_if(F.col("other") < F.col("node")).alias("smaller"),
    )
    return degrees.where((F.col("smaller") > 0) & (F.col("neighbours") > 1)).isEmpty()


def _with_min_neighbour(edges: DataFrame, skewed_groups: SkewedGroups) -> DataFrame:
    """Add `smallest`, the minimum of each edge's `node` and all of that node's neighbours."""
    neighbourhoods = OrderedGroups.of(edges, ["node"], ["other"], skewed_groups)
    return neighbourhoods.annotate(smallest=OVERALL.min(F.least("node", "other"))).rows


def _large_star(symmetric_edges: DataFrame, skewed_groups: SkewedGroups) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(symmetric_edges, skewed_groups).where(
        F.col("other") > F.col("node")
    )
    return (
        larger_neighbours.select("other", "smallest").toDF("node", "other").distinct()
    )


def _small_star(oriented_edges: DataFrame, skewed_groups: SkewedGroups) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(oriented_edges, skewed_groups)
        .select(source_node, "smallest")
        .toDF("node", "other")
        .distinct()
    )
