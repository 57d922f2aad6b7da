"""Compute connected components over edges between documents."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from halfstar.operators.components import connected_components
from halfstar.runtime import register_pickle_by_value
from halfstar.sources.scratch import store

register_pickle_by_value(__name__)

LINKS_PER_TASK = 1_000_000


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the smallest node in its local component."""
    edge_batches = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not edge_batches:
        return
    nodes, edges = np.unique(np.concatenate(edge_batches), return_inverse=True)
    parents = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    is_non_root = nodes[parents] != nodes
    yield pa.record_batch(
        {"node": nodes[is_non_root], "component": nodes[parents[is_non_root]]}
    )


def components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the smallest id in its component, omitting the roots themselves.

    Each task first contracts an arbitrary, bounded partition of the edges. Components that span
    several partitions are then merged by distributed star contraction.
    """
    edges_df = store(edges_df.toDF("one", "other"))
    n_partitions = max(1, math.ceil(edges_df.count() / LINKS_PER_TASK))
    contracted_df = store(
        edges_df.repartition(n_partitions).mapInArrow(
            _contract_edges, "node bigint, component bigint"
        )
    )
    return contracted_df if n_partitions == 1 else connected_components(contracted_df)


def with_component_id(
    rows: DataFrame, components_df: DataFrame, name: str
) -> DataFrame:
    """Add a column ``name`` with each row's component id, defaulting to its own ``doc_id``."""
    return rows.join(components_df.toDF("doc_id", name), "doc_id", "left").withColumn(
        name, coalesce(name, "doc_id")
    )
