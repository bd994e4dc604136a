"""Link rows that share a key and compute the connected components of the resulting graph."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, struct, xxhash64

from wardlake.operators.joins import lookup
from wardlake.operators.sparse_joins import sparse_lookup
from wardlake.storage.scratch import materialize


def with_min_node(rows: DataFrame, keys: Sequence[str], node_col: str) -> DataFrame:
    """Return rows whose key is shared by multiple nodes, with the key's minimum node as `smallest`.

    Linking every node to the minimum connects a group of n nodes with n - 1 edges instead of all pairs.
    """
    node_bounds = rows.groupBy(*keys).agg(
        F.min(node_col).alias("smallest"), F.max(node_col).alias("greatest")
    )
    shared_keys = materialize(
        node_bounds.filter(col("smallest") < col("greatest")).drop("greatest"), "shared"
    )
    return sparse_lookup(rows, shared_keys, keys)


def connected_components(links: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node linked to another. `links` has two node columns.

    Each component is identified by one of its nodes. Uses randomized contraction (Bögeholz, Brand
    and Todor, ICDE 2020): each iteration merges every node into the node with the smallest hash
    among itself and its neighbours. This shrinks the graph by a constant fraction regardless of
    topology, so even a long chain takes O(log n) iterations. Each contracted graph is materialized,
    and no component is ever collected into a single task.
    """
    mappings = []
    edges = _materialize_edges(links.toDF("one", "other"))
    while not edges.isEmpty():
        mapping = _contract_components(edges, seed=len(mappings))
        mappings.append(mapping)
        src_mapped = lookup(edges, mapping.toDF("one", "new_one"), "one")
        mapped_edges = lookup(
            src_mapped, mapping.toDF("other", "new_other"), "other", sample=edges
        )
        edges = _materialize_edges(
            mapped_edges.selectExpr("new_one AS one", "new_other AS other")
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved_df = lookup(
            mapping, components.toDF("component", "final"), "component", "left"
        )
        components = materialize(
            resolved_df.selectExpr("node", "coalesce(final, component) AS component"),
            "components",
        )
    return components


def _materialize_edges(links: DataFrame) -> DataFrame:
    edges = links.filter("one != other").selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    return materialize(edges.distinct(), "edges")


def _contract_components(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
        )

    candidates = edges.select(
        explode(array("one", "other")).alias("node"),
        least(rank_by_hash("one"), rank_by_hash("other")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
