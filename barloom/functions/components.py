"""Connected components by alternating small-star and large-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and even a long chain converges in a logarithmic number of steps.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, greatest, least

from barloom.functions.skew import salted_join
from barloom.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, its component's minimum node. Roots get no row.

    ``input_edges`` has two columns, the endpoints of an undirected edge.
    """
    edges = materialize(
        _orient_edges(input_edges, *map(col, input_edges.columns)), "components"
    )
    steps = cycle([_small_star, _large_star])
    while not _is_star_forest(edges):
        edges = materialize(next(steps)(edges), "components")
    return edges


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
    return edges.filter("node != root").distinct()


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, _min_roots(edges), ["node"])
    return _orient_edges(joined, expr("IF(root = least, node, root)"), col("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    grandparents = _min_roots(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, grandparents, ["root"], "left")
    return _orient_edges(joined, col("node"), coalesce("least", "root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "id")
    unconverged = bool_or(col("end") == "node") & (count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
