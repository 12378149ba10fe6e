"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from matinee.operators.joins import join_lookup
from matinee.sources.scratch import materialize


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return join_lookup(edges, grandparents, "parent", "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and all its parents to its minimum parent."""
    new_edges = join_lookup(edges, _get_min_parents(edges), "node").select(
        explode(array("node", "parent")), "least"
    )
    return new_edges.toDF("node", "parent").filter(col("node") != col("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_child").alias("n_parents"), count("*").alias("n_edges")
    )
    return degrees.filter((col("n_parents") > 0) & (col("n_edges") > 1)).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, the minimum id reachable from it.

    Root nodes are omitted from the result. The number of steps is logarithmic in the component size.
    Each step is materialized, and none collects a node's adjacency list.
    """
    directed = links.select(
        greatest(*links.columns).alias("node"), least(*links.columns).alias("parent")
    )
    edges = materialize(directed.filter(col("node") != col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(
            _large_star(materialize(_small_star(edges).distinct())).distinct()
        )
    return edges.withColumnRenamed("parent", "component")
