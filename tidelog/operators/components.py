"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.skew import skew_join
from tidelog.storage.scratch import ScratchFolders, stage


def find_connected_components(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each connected `node` to `root`, the minimum node in its component. Roots have no row."""
    oriented_edges = input_edges.select(
        F.greatest(src_column, dst_column).alias("high"),
        F.least(src_column, dst_column).alias("low"),
    )
    previous_scratch = ScratchFolders()
    current_scratch = ScratchFolders()
    try:
        with current_scratch.collecting():
            edges = _stage_distinct_edges(oriented_edges)
        while not _is_forest_of_stars(edges):
            previous_scratch, current_scratch = current_scratch, ScratchFolders()
            with current_scratch.collecting():
                edges = _stage_distinct_edges(
                    _small_star(_stage_distinct_edges(_large_star(edges)))
                )
            previous_scratch.release()
        return stage(
            edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        )
    finally:
        previous_scratch.release()
        current_scratch.release()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _with_min_neighbour(edges, "low")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return _with_min_neighbour(edges, "high").select(high, "least").toDF("high", "low")


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add `least`, the minimum of the smaller neighbours of each edge's `endpoint` node."""
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint)).agg(
        F.min("low").alias("least")
    )
    hashed_edges = edges.withColumn("_edge", F.xxhash64("high", "low"))
    return skew_join(hashed_edges, min_neighbours, [endpoint], ["_edge"], "left")


def _stage_distinct_edges(edges: DataFrame) -> DataFrame:
    return stage(edges.filter(F.col("high") != F.col("low")).distinct())


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            F.bool_or(F.col("end") == "high").alias("has_smaller"),
            F.count("*").alias("degree"),
        )
        .filter(F.col("has_smaller") & (F.col("degree") > 1))
        .isEmpty()
    )
