"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and long chains shrink geometrically. Each step is a per-node minimum followed by a
lookup join, so the edges of a high-degree node are never collected in a single task.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.lookup import lookup_join
from logtally.operators.sizing import materialize
from logtally.sources.files import scratch_folder

_EDGE_COLUMNS = ("high", "low")


def connected_components(
    df: DataFrame, src_col: str, dst_col: str, folder: str | None = None
) -> DataFrame:
    """Label each ``node`` of an edge list with its ``component``, the smallest connected node ID.

    The result is materialized in `folder`, or in a new work folder if none is given.
    """
    oriented = df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    with scratch_folder(df.sparkSession, "components") as scratch:
        oriented = materialize(oriented.distinct(), f"{scratch}/links")
        is_self_loop = F.col("high") == F.col("low")
        edges = oriented.filter(~is_self_loop)
        for iteration in count():
            edges = materialize(
                _large_star(edges).distinct(), f"{scratch}/large-{iteration}"
            )
            edges = materialize(
                _small_star(edges).distinct(), f"{scratch}/small-{iteration}"
            )
            if _is_star_forest(edges):
                break
        members = edges.unionByName(oriented.filter(is_self_loop)).select(
            F.explode(F.array(*_EDGE_COLUMNS)).alias("node"), "low"
        )
        return materialize(
            members.groupBy("node").agg(F.min("low").alias("component")), folder
        )


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``, the minimum smaller neighbour of each edge's `endpoint`, or null if none."""
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint)).agg(
        F.min("low").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, [endpoint], identity=_EDGE_COLUMNS)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _with_min_neighbour(edges, "low")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = _with_min_neighbour(edges, "high")
    return joined.select(new_high.alias("high"), F.col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("points_down").alias("down"), F.count("*").alias("n")
    )
    return nodes.filter((F.col("down") == 1) & (F.col("n") > 1)).isEmpty()
