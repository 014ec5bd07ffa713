"""Distributed connected components for graphs too large for a single machine.

Two steps alternate, as in Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Each task contracts its local edges into stars, then pointer jumping links nodes to grandparents.
Edges are partitioned only by their larger endpoint, so a huge star's centre is never a hot key.
"""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from farehouse.llm.batches import Batches, map_partitions
from farehouse.llm.workspace import Workspace

_BATCHES_PER_CHUNK = 100


def connected_components(id_pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` in the integer id pairs to ``parent``, the smallest id in its component.

    The root (smallest id) of each component is not returned as a ``node``.
    """
    edges = id_pairs.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    while True:
        edges_by_node = edges.repartition("node").sortWithinPartitions("node")
        edges = workspace.store(
            map_partitions(
                edges_by_node, _contract_to_stars, "node bigint, parent bigint"
            )
        )
        if _is_star_forest(edges):
            return edges
        grandparents = workspace.store(
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        )
        edges = edges.join(grandparents, "parent", "left").selectExpr(
            "node", "coalesce(above, parent) AS parent"
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    is_non_leaf_child = expr("bool_or(is_child) AND count(*) > 1 AS tangled")
    return endpoints.groupBy("id").agg(is_non_leaf_child).filter("tangled").isEmpty()


def _contract_to_stars(batches: Batches) -> Batches:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        ids, endpoints = np.unique(np.concatenate(edges.columns), return_inverse=True)
        roots = np.arange(len(ids))
        endpoints = endpoints.reshape(2, -1)
        while ((root_pairs := roots[endpoints])[0] != root_pairs[1]).any():
            np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        is_child = ids != ids[roots]
        yield pa.record_batch({"node": ids[is_child], "parent": ids[roots[is_child]]})
