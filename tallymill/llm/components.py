"""Distributed connected components for graphs too large for a single machine.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Two steps alternate until every
component is a star centred on its smallest node. First, each edge's lower endpoint is replaced by its own smallest
neighbour. Then each task contracts the edges in its partition, batch by batch. Each iteration at least halves path
lengths.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode

from tallymill.workspace import checkpoint, scratch_table

EDGE_SCHEMA = "high bigint, low bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    Edges must satisfy ``high > low``. The smallest node of each component is omitted from the output. Runs eagerly.
    """
    edges = checkpoint(edges)
    while True:
        with scratch_table(_find_internal_nodes(edges)) as internal_nodes:
            if internal_nodes.isEmpty():
                return edges.select(
                    col("high").alias("node"), col("low").alias("component")
                )
            relinked = edges.join(internal_nodes, "low", "left").select(
                "high", coalesce("least", "low").alias("low")
            )
            partitioned = relinked.repartition("high").sortWithinPartitions(
                "high", "low"
            )
            edges = checkpoint(partitioned.mapInArrow(_contract_edges, EDGE_SCHEMA))


def star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(indices, 2)
    roots = np.arange(len(nodes))
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _find_internal_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes (``low``) that are neither a star's root nor a leaf, with their smallest neighbour (``least``)."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("least"), count("*").alias("degree")
    )
    return nodes.filter("least < node AND degree > 1").select(
        col("node").alias("low"), "least"
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch of edges into stars.

    A batch's last node may have more edges in the next batch, so its one remaining edge is carried over.
    """
    carry_high = carry_low = np.zeros(0, np.int64)
    for batch in batches:
        high, low = star_edges(
            np.append(carry_high, batch["high"]), np.append(carry_low, batch["low"])
        )
        carry_high, carry_low = high[-1:], low[-1:]
        yield pa.record_batch({"high": high[:-1], "low": low[:-1]})
    yield pa.record_batch({"high": carry_high, "low": carry_low})
