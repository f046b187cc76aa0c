"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from barwright.operators.skew import uniform_salted_join
from barwright.runtime.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's minimum node, `to`. The minimum itself gets no row.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until each component is
    a star. Neither step increases the edge count, and both shrink path lengths geometrically.
    """
    edges = materialize(_orient_edges(edges.filter(col("node") != col("to"))))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        greatest("node", "to").alias("node"), least("node", "to").alias("to")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has exactly one, and no incoming edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, to, false) AS (node, links_down)"
    )
    has_extra_edges = expr("bool_or(links_down) AND count(*) > 1 AS tangled")
    return endpoints.groupBy("node").agg(has_extra_edges).filter("tangled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with its minimum neighbour, if that is smaller still."""
    min_neighbours = edges.groupBy(col("node").alias("to")).agg(
        F.min(edges["to"]).alias("least")
    )
    joined = uniform_salted_join(edges, min_neighbours, ["to"], "left")
    return joined.select("node", coalesce("least", "to").alias("to"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("to").alias("least"))
    joined = uniform_salted_join(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "if(to = least, node, to) AS node", "least AS to"
    ).distinct()
