"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staylens.operators.joins import HotKeys
from staylens.workspace import IterationState

MIN_HUB_LINKS = 128


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to its component's ``root``, the node with the smallest ID.

    Roots have no row of their own. Large-star and small-star steps alternate until each component
    is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014). The edge
    count never grows, and a path of n nodes converges in about log n iterations rather than n.
    """
    state = IterationState(links.sparkSession, "components")
    edges = links.filter(f"{src_col} <> {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
        "true AS moved",
    )
    while True:
        distinct_edges = edges.groupBy("node", "root").agg(
            expr("bool_or(moved) AS moved")
        )
        edges, metrics = state.save(
            distinct_edges, edges="count(*)", moved="count_if(moved)"
        )
        if not metrics["moved"]:
            return edges.drop("moved")
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) AS (node, neighbour)"
        )
        hubs = HotKeys.find(
            symmetric_edges, ["node"], 2 * metrics["edges"], MIN_HUB_LINKS
        )
        edges = _small_star(_large_star(symmetric_edges, hubs), hubs)


def _large_star(symmetric_edges: DataFrame, hubs: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        hubs.with_totals(symmetric_edges, lowest="min(neighbour)")
        .filter("neighbour > node")
        .selectExpr(
            "neighbour AS node", "least(lowest, node) AS root", "lowest < node AS moved"
        )
    )


def _small_star(edges: DataFrame, hubs: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    return hubs.with_totals(edges, lowest="min(root)").selectExpr(
        "if(root = lowest, node, root) AS node",
        "lowest AS root",
        "moved OR root <> lowest AS moved",
    )
