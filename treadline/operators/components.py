"""Connected components by randomized contraction (based on Boegeholz, Brand and Todor, ICDE 2020).

In each iteration, every task runs union-find on its local edges, and each node is merged into the node with the
lowest hash in its local components. The graph shrinks by at least a constant factor per iteration, so even long
chains need at most a logarithmic number of iterations. Tasks process edges in bounded chunks, and no step collects
all of a node's neighbors or a whole component: joins on high-degree nodes and large components are salted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from treadline.operators.skew import salted_join
from treadline.sources.scratch import materialize

# One million edges at Spark's default Arrow batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that an edge ``(a, b)`` connects to a different node.

    Each component is identified by an arbitrary one of its nodes.
    """
    edges_df = materialize(_simplify_edges(edges_df))
    mappings = []
    while not edges_df.isEmpty():
        mappings.append(
            materialize(_find_local_components(edges_df, seed=len(mappings)))
        )
        edges_df = materialize(
            _simplify_edges(
                _relabel_nodes(
                    _relabel_nodes(edges_df, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )

    # Compose the mappings in reverse so that each join is only as large as the graph was in that iteration.
    components_df = (
        mappings.pop().drop("uses") if mappings else edges_df.toDF("node", "component")
    )
    for mapping_df in reversed(mappings):
        sizes_df = mapping_df.groupBy(col("component").alias("node")).agg(
            count("*").alias("uses")
        )
        labels_df = sizes_df.join(components_df, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        components_df = _relabel_nodes(
            mapping_df.drop("uses"), "component", materialize(labels_df)
        )
    return components_df


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    filtered_df = edges_df.where(col("a") != col("b"))
    return filtered_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_local_components(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the node with the lowest hash in any of its task-local components.

    ``uses`` is the node's degree. The helpers are nested so that they are serialized with the task, and executors
    do not need this package installed.
    """

    def find_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
        """Run vectorized union-find: attach each higher root to a lower one, then compress paths."""
        root = np.arange(num_nodes)
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        return root

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            tables = [
                pa.Table.from_batches(chunk).select([endpoint, f"{endpoint}_draw"])
                for endpoint in "ab"
            ]
            endpoints = pa.concat_tables(
                table.rename_columns(["node", "draw"]) for table in tables
            )
            # Assign node indices in hash order.
            hash_order = np.argsort(endpoints["draw"].to_numpy())
            encoded = (
                endpoints["node"].take(hash_order).combine_chunks().dictionary_encode()
            )
            a, b = np.split(encoded.indices.to_numpy()[np.argsort(hash_order)], 2)
            nodes = encoded.dictionary
            roots = nodes.take(find_roots(a, b, len(nodes)))
            degrees = np.bincount(encoded.indices.to_numpy())
            yield pa.record_batch({"node": nodes, "component": roots, "uses": degrees})

    hashed_df = edges_df.withColumns(
        {f"{endpoint}_draw": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    local_roots_df = hashed_df.mapInArrow(
        contract_partition,
        edges_df.selectExpr("a AS node", "b AS component", "0L AS uses").schema,
    )
    min_by_hash = F.min(struct(xxhash64(lit(seed), "component"), "component"))
    return local_roots_df.groupBy("node").agg(
        min_by_hash["component"].alias("component"), F.sum("uses").alias("uses")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component. ``mapping_df`` must list every node and its frequency."""
    labels_df = mapping_df.select(
        col("node").alias(column), col("component").alias("_new"), "uses"
    )
    return (
        salted_join(df, labels_df, [column], "uses")
        .withColumn(column, col("_new"))
        .select(df.columns)
    )
