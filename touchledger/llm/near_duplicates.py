"""Near-duplicate detection using MinHash candidates verified against the full shingle sets.

Documents with identical shingle sets are deduplicated first. Each remaining document is compared with a few nearest
neighbours in the LSH forest and, in an oversized region, with the rest of its leaf, which connects most of each group.
Every document outside its region's largest component is then compared with the whole region. This preserves all
connectivity within a region without enumerating every pair in a large group of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import find_run_offsets, rebatch_by_key
from touchledger.llm.lsh_forest import LSHForest
from touchledger.llm.shingles import (
    SKETCH_SCHEMA,
    find_component_edges,
    similar_enough,
    sketch,
)
from touchledger.llm.tables import (
    make_batch_udf,
    select_id_and_text,
    shuffle_partitions,
    stage,
    make_text_udf,
    deduplicate_documents,
)
from touchledger.operators.components import connected_components

_EDGES_PER_TASK = 1_000_000
_BATCHES_PER_CHUNK = 100
_TILE_BATCH_ROWS = 2_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_similarity_percent: int = 75,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document. This is a corpus-level operator.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `min_similarity_percent`. A
    shingle is `shingle_words` consecutive words, split on ASCII whitespace with A-Z lowercased. `component_id` is the
    smallest id in the connected component, and that document is marked `kept`. Null, empty or blank texts have no
    shingles and are never linked. There are no false positives; see `LSHForest` for the false negative rate.
    """
    texts = select_id_and_text(deduplicate_documents(docs))
    sketch_udf = make_text_udf(
        partial(sketch, shingle_words, forest.minhashes),
        SKETCH_SCHEMA,
        slice_bytes=1 << 19,
    )
    sketches = stage(
        texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )

    non_empty = sketches.where(F.col("n_shingles") > 0)
    duplicate_digests = (
        non_empty.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = stage(
        non_empty.join(stage(duplicate_digests), "digest")
        .where("doc_id != original")
        .select("doc_id", "original")
    )
    lsh_index = forest.plant(non_empty.join(duplicates, "doc_id", "anti"))
    components = _find_duplicate_components(
        forest, lsh_index, texts, shingle_words, min_similarity_percent
    )

    members = sketches.join(duplicates, "doc_id", "left").withColumn(
        "original", F.coalesce("original", "doc_id")
    )
    members = _with_component_id(members, "original", components, "component_id")
    return members.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.expr("doc_id = component_id").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each group from `find_near_duplicate_groups`, with all its columns."""
    duplicates = find_near_duplicate_groups(docs, **options).where(~F.col("kept"))
    return (
        deduplicate_documents(docs)
        .join(duplicates, "doc_id", "anti")
        .select(*(f"`{name}`" for name in docs.columns))
    )


def _find_duplicate_components(
    forest: LSHForest,
    members: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    min_similarity_percent: int,
) -> DataFrame:
    """Return `node` and `component` for each indexed document that has at least one edge."""
    # Force a sort-merge join: `members` grows with the corpus, so it must never be broadcast.
    texts = stage(
        texts.join(members.select("doc_id").distinct().hint("merge"), "doc_id", "semi")
    )

    # Only `other` can be a hot key. Joining on it last lets Spark detect and split the skewed partitions.
    pairs = (
        forest.nearest_pairs(members, min_similarity_percent)
        .join(texts, "doc_id")
        .join(texts.toDF("other", "theirs"), "other")
    )
    is_similar_udf = make_batch_udf(
        partial(similar_enough, shingle_words, min_similarity_percent), "boolean"
    )
    edges = stage(
        pairs.where(is_similar_udf(F.struct("text", "theirs"))).select(
            "doc_id", "other"
        )
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", _TILE_BATCH_ROWS):
            tiles = (
                batch[start:end]
                for start, end in pairwise(find_run_offsets(batch["tile"].to_numpy()))
            )
            batch_edges = [
                edge
                for tile in tiles
                for edge in find_component_edges(
                    shingle_words, min_similarity_percent, tile
                )
            ]
            yield pa.record_batch(
                list(np.array(batch_edges, np.int64).reshape(-1, 2).T),
                ["doc_id", "other"],
            )

    def find_edges_within(nodes: DataFrame) -> DataFrame:
        tiled = (
            forest.tiles(nodes)
            .join(texts, "doc_id")
            .repartition(shuffle_partitions(texts), "tile")
        )
        return stage(
            tiled.sortWithinPartitions("tile").mapInArrow(
                search_tiles, "doc_id long, other long"
            )
        )

    regions = forest.open_regions(
        _with_component_id(
            members, "doc_id", _find_connected_components(edges), "component"
        )
    )
    if (leaves := forest.leaves(regions)) is not None:
        edges = edges.union(find_edges_within(leaves))
        members = regions.drop("component")
        regions = forest.open_regions(
            _with_component_id(
                members, "doc_id", _find_connected_components(edges), "component"
            )
        )
    return _find_connected_components(edges.union(find_edges_within(regions)))


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Find connected components, first contracting paths within each task to reduce the number of shuffles."""
    num_tasks = 1 + edges.count() // _EDGES_PER_TASK
    return connected_components(
        edges.coalesce(num_tasks).mapInArrow(
            _contract_to_stars, "node long, other long"
        )
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each bounded chunk of edges with edges from every node to the smallest node it reaches in that chunk."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        nodes, endpoints = np.unique(
            np.stack(pa.concat_batches(chunk).columns), return_inverse=True
        )
        parents = np.arange(len(nodes))
        while np.ptp(roots := parents[endpoints], axis=0).any():
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
        yield pa.record_batch({"node": nodes, "other": nodes[parents]})


def _with_component_id(
    df: DataFrame, id_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the component of the document in `id_col` as `output_col`, defaulting to its own id if it has no edges."""
    return df.join(components.toDF(id_col, output_col), id_col, "left").withColumn(
        output_col, F.coalesce(output_col, id_col)
    )
