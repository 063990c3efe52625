"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, ifnull, least, when

from latecast.operators.joins import lookup_join
from latecast.sources.scratch import Sized, materialize, releases_scratch


@releases_scratch
def connected_components(links: DataFrame) -> DataFrame:
    """Given (`left`, `right`) edges, map each non-root `node` to its `root`, the smallest node in its component.

    Each step needs only a node's minimum neighbour, so no task collects an adjacency list, whatever the node's
    degree. Edges are materialized after each step, so losing an executor recomputes at most that step.
    """
    edges = links.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("lower")
    )
    edges = materialize(edges.where("node != lower"))
    while True:
        min_neighbours = _find_min_neighbours(edges)
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        with_roots = lookup_join(
            edges, min_neighbours.select("node AS lower", "root"), ["lower"]
        )
        if (
            min_neighbours.rows.where("forked").isEmpty()
            and with_roots.where("root IS NOT NULL").isEmpty()
        ):
            return min_neighbours.rows.select("node", "root")
        edges = with_roots.select("node", ifnull("root", "lower").alias("lower"))
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        joined = lookup_join(edges, _find_min_neighbours(edges), ["node"], "inner")
        source_node = when(col("lower") == col("root"), col("node")).otherwise(
            col("lower")
        )
        edges = materialize(
            joined.select(
                source_node.alias("node"), col("root").alias("lower")
            ).distinct()
        )


def _find_min_neighbours(edges: DataFrame) -> Sized:
    has_multiple_parents = F.min("lower") != F.max("lower")
    return Sized.of(
        edges.groupBy("node").agg(
            F.min("lower").alias("root"), has_multiple_parents.alias("forked")
        )
    )
