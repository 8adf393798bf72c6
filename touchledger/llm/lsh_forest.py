"""Candidate pair generation using an LSH forest over MinHash signatures.

See Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005). Each tree uses its own
slice of the signature as the document label and is represented as the documents sorted by label. Documents whose labels
share the first `min_depth` values form a region (an LSH bucket). A longer common prefix suggests higher similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.shingles import MINHASH_TYPE
from touchledger.llm.tables import stage
from touchledger.operators.ordered import EARLIER, OVERALL, OrderedGroups


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters and candidate generation.

    Sets with similarity `s` share no region with probability `(1 - s ** min_depth) ** trees`: by default 5e-6 at 0.75
    and 5e-8 at 0.8. A node is oversized if more than `leaf_size` of its documents are outside its largest known
    component. An oversized region is split into leaves, down to `max_depth`, to link most of its documents cheaply
    before the whole region is searched, so `leaf_size` only affects performance.
    """

    trees: int = 32
    min_depth: int = 4
    max_depth: int = 8
    leaf_size: int = 2_000
    tile_shingles: int = 400_000

    @property
    def minhashes(self) -> int:
        return self.trees * self.max_depth

    def plant(self, sketches: DataFrame) -> DataFrame:
        """Build the index, with one row per document and tree, excluding single-document regions.

        `previous` is the preceding document in label order, and `smallest` is the document with the fewest shingles in
        the region.
        """
        label_bytes = self.max_depth * MINHASH_TYPE.itemsize
        labels = F.array(
            *(
                F.substring("signature", 1 + tree * label_bytes, label_bytes)
                for tree in range(self.trees)
            )
        )
        entries = sketches.select(
            "doc_id", "n_shingles", F.posexplode(labels).alias("tree", "label")
        )
        entries = entries.withColumn(
            "region", F.xxhash64("tree", _label_prefix("label", self.min_depth))
        ).drop("tree")
        shared_regions = entries.groupBy("region").count().where(F.col("count") > 1)
        members = stage(entries.join(shared_regions.hint("merge"), "region", "semi"))
        ordered = OrderedGroups.of(members, ["region"], ["label", "doc_id"]).annotate(
            previous=EARLIER.max(F.struct("label", "doc_id", "n_shingles")),
            smallest=OVERALL.min(_size_ordered_doc()),
        )
        return stage(ordered.rows)

    def nearest_pairs(
        self, members: DataFrame, min_similarity_percent: int, num_neighbours: int = 3
    ) -> DataFrame:
        """Return (`doc_id`, `other`) candidate pairs from the predecessors with the longest common prefix in any tree.

        Each document is also paired with the smallest set in any of its regions: among documents made of a shared
        template plus unique text, the smallest is the most similar to all the others.
        """
        depths = range(self.min_depth, self.max_depth + 1)
        matching_depths = sum(
            (
                _label_prefix("label", depth) == _label_prefix("previous.label", depth)
            ).cast("int")
            for depth in depths
        )
        predecessors = F.collect_list(
            F.when(
                F.isnotnull("previous"),
                F.struct(
                    -matching_depths, _size_ordered_doc("previous.").alias("other")
                ),
            )
        )
        nearest = F.slice(
            F.array_distinct(F.sort_array(predecessors)["other"]), 1, num_neighbours
        )
        candidates = F.array_union(nearest, F.array(F.min("smallest"))).alias("others")
        pairs = (
            members.groupBy(_size_ordered_doc().alias("own"))
            .agg(candidates)
            .select("own", F.explode("others").alias("other"))
        )
        larger = F.greatest("own", "other")
        smaller = F.least("own", "other")
        filtered_pairs = pairs.where(
            (larger != smaller)
            & (
                100 * smaller["n_shingles"]
                >= min_similarity_percent * larger["n_shingles"]
            )
        )
        return filtered_pairs.select(
            larger["doc_id"].alias("doc_id"), smaller["doc_id"].alias("other")
        ).distinct()

    def open_regions(self, members: DataFrame) -> DataFrame:
        """Assign members to their regions, excluding regions with a single `component`."""
        return _assign_unresolved_nodes(members, self.min_depth)

    def leaves(self, regions: DataFrame) -> DataFrame | None:
        """Split oversized `open_regions` into the shallowest nodes within `leaf_size`. Return None if none is split."""
        nodes, leaves = regions, []
        is_oversized = F.col("outsiders") > self.leaf_size
        for depth in range(self.min_depth + 1, self.max_depth + 1):
            if nodes.where(is_oversized).isEmpty():
                break
            nodes = _assign_unresolved_nodes(nodes.where(is_oversized), depth)
            leaves.append(
                nodes.where(~is_oversized) if depth < self.max_depth else nodes
            )
        return reduce(DataFrame.union, leaves) if leaves else None

    def tiles(self, nodes: DataFrame) -> DataFrame:
        """Tile `open_regions` or `leaves` so any two documents in one node but different components share a `tile`.

        Each node is a grid of tiles. A member has `is_target` set in the tiles of one column and, if it is outside the
        node's largest component, `is_probe` set in the tiles of one row. Each side of a tile holds about
        `tile_shingles` shingles, so an oversized node gets more tiles rather than skipping comparisons.
        """
        num_rows, num_columns = (
            F.ceil(F.col(size_col) / self.tile_shingles)
            for size_col in ("outside_shingles", "shingles")
        )
        doc_row, doc_column = (
            F.pmod(F.xxhash64("doc_id"), count) for count in (num_rows, num_columns)
        )
        is_outside_largest = F.col("component") != F.col("largest")

        def build_tile(row: Column, column: Column) -> Column:
            roles = (is_outside_largest & (row == doc_row)).alias("is_probe"), (
                column == doc_column
            ).alias("is_target")
            return F.struct(F.xxhash64("ids", row, column).alias("tile"), *roles)

        column_tiles = F.transform(
            F.sequence(F.lit(0), num_rows - 1), lambda row: build_tile(row, doc_column)
        )
        row_tiles = F.transform(
            F.sequence(F.lit(0), num_columns - 1),
            lambda column: build_tile(doc_row, column),
        )
        doc_tiles = F.when(
            is_outside_largest, F.concat(column_tiles, row_tiles)
        ).otherwise(column_tiles)
        # A grid is keyed by a hash of its members, so a node that appears in several trees is deduplicated.
        return nodes.select(F.inline(doc_tiles), "doc_id", "component").distinct()


def _assign_unresolved_nodes(members: DataFrame, depth: int) -> DataFrame:
    """Assign members to their nodes at `depth` and add node size statistics, excluding single-component nodes."""
    member_cols = ["region", "label", "doc_id", "n_shingles", "component"]
    assigned = members.select(
        *member_cols, F.xxhash64("region", _label_prefix("label", depth)).alias("node")
    )
    component_stats = assigned.groupBy("node", "component").agg(
        F.count("*").alias("size"),
        F.sum("n_shingles").alias("shingles"),
        F.bit_xor(F.xxhash64("doc_id")).alias("ids"),
    )
    largest = F.max(F.struct("size", "component", "shingles"))
    node_stats = component_stats.groupBy("node").agg(
        F.bit_xor("ids").alias("ids"),
        largest["component"].alias("largest"),
        F.sum("shingles").alias("shingles"),
        (F.sum("size") - largest["size"]).alias("outsiders"),
        (F.sum("shingles") - largest["shingles"]).alias("outside_shingles"),
    )
    return stage(assigned.join(node_stats.where(F.col("outsiders") > 0), "node"))


def _label_prefix(label_col: str, depth: int) -> Column:
    return F.substring(label_col, 1, depth * MINHASH_TYPE.itemsize)


def _size_ordered_doc(prefix: str = "") -> Column:
    """Return a struct that orders documents by shingle count, then by id."""
    return F.struct(f"{prefix}n_shingles", f"{prefix}doc_id")
