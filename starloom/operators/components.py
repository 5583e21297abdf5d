"""Connected components for records that are transitively linked by shared values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from starloom.operators.joins import salted_join, with_group_totals
from starloom.sources.scratch import stage


def links_by_shared_key(rows: DataFrame, node: str, keys: Sequence[str]) -> DataFrame:
    """Link each node to the smallest node with the same key: n - 1 edges for n nodes, not n^2."""
    bounds = {"root": F.min(node), "last": F.max(node)}
    shared = with_group_totals(
        rows.select(node, *keys), keys, [node], "root != last", **bounds
    )
    return shared.select(col(node).alias("node"), "root").where("node != root")


def _hook(edges: DataFrame) -> DataFrame:
    """Link each node and its other smaller neighbours to its minimum neighbour (small-star)."""
    is_min_neighbour = col("root") == col("least")
    return with_group_totals(edges, ["node"], ["root"], least=F.min("root")).select(
        when(is_min_neighbour, col("node")).otherwise(col("root")).alias("node"),
        col("least").alias("root"),
        (~is_min_neighbour).alias("moved"),
    )


def _shortcut_links(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with its minimum neighbour, if any (large-star)."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return salted_join(edges, min_neighbours, ["root"], ["node"]).select(
        "node",
        coalesce("least", "root").alias("root"),
        (col("moved") | col("least").isNotNull()).alias("moved"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its smallest reachable ``root``, omitting the roots themselves.

    ``edges`` has two columns of the same orderable type. Uses the small-star and large-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration halves
    path lengths without adding edges or collecting a node's neighbours in one partition.
    """
    endpoints = edges.columns
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    state = stage(edges.where(col("node") != col("root")).distinct(), moved=count("*"))
    while state.metrics["moved"]:
        grouped_edges = _shortcut_links(stage(_hook(state.rows)).rows).groupBy(
            "node", "root"
        )
        state = stage(
            grouped_edges.agg(F.max("moved").alias("moved")), moved=count_if("moved")
        )
    return state.rows.select("node", "root")


def with_component(
    rows: DataFrame, node: str, edges: DataFrame, component_col: str
) -> DataFrame:
    """Add a component id, the smallest reachable node, to ``rows`` (one row per node).

    An isolated node is its own component.
    """
    roots = connected_components(edges).toDF(node, component_col)
    return rows.join(roots, node, "left").withColumn(
        component_col, coalesce(component_col, node)
    )
