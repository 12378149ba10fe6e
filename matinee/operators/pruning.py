"""Iteratively prune rare users and movies to compute the k-core of the rating graph.

Ratings are counted once. A state table then tracks each id's surplus over the minimum count (`spare`),
and each pass only subtracts the ratings shared with the ids being removed.
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    greatest,
    inline,
    isnull,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from matinee.defaults import RARE_THRESHOLD
from matinee.frames import USER_MOVIE_KEYS, n_parts, union_all
from matinee.kernels.arrays import expand_ranges
from matinee.operators.activity import SIDES, activity, select_side
from matinee.operators.components import connected_components
from matinee.operators.joins import LookupJoin, join_lookup
from matinee.sizes import broadcast_if_small
from matinee.sources.scratch import materialize

PASSES_BEFORE_LOOKAHEAD = 6
LINKS_PER_TASK = 1_000_000
ID = ["side", "original_id"]


def _join_on_user_and_movie(
    ratings: DataFrame, lookups: list[DataFrame], how: str
) -> DataFrame:
    joined = ratings
    for key, lookup in zip(USER_MOVIE_KEYS, lookups):
        joined = LookupJoin.choose(ratings, lookup, key)(joined, lookup, how)
    return joined


def _after_fall(
    standing: DataFrame, falling: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Remove the `falling` ids from `standing` and subtract their ratings from each neighbour's surplus."""
    lost_ratings = union_all(
        join_lookup(
            ratings, select_side(falling, side), f"{side}_id", "left_semi"
        ).select(
            lit(other_side).alias("side"), col(f"{other_side}_id").alias("original_id")
        )
        for side, other_side in (SIDES, SIDES[::-1])
    )
    changes = union_all([lost_ratings, falling.withColumn("falls", lit(True))]).groupBy(
        ID
    )
    changes = materialize(
        changes.agg(F.count("*").alias("n_lost"), bool_or("falls").alias("falls"))
    )
    remaining = standing.join(broadcast_if_small(changes), ID, "left").filter(
        isnull("falls")
    )
    return remaining.select(*ID, (col("spare") - zeroifnull("n_lost")).alias("spare"))


def _cascade_removals(links: pa.Table) -> pa.Table:
    """Return the nodes pruned by cascading along these edges. Removing a `source` reduces its `node`'s surplus."""
    encoded = pc.dictionary_encode(
        pa.concat_arrays(
            [links[endpoint].combine_chunks() for endpoint in ("source", "node")]
        )
    )
    sources, targets = encoded.indices.to_numpy().reshape(2, -1)
    surplus = np.zeros(len(encoded.dictionary), np.int64)
    surplus[sources], surplus[targets] = links["source_spare"], links["spare"]
    edges_by_source = np.argsort(sources)
    out_degrees = np.bincount(sources, minlength=len(surplus))
    offsets = np.cumsum(out_degrees) - out_degrees
    weights = links["count"].to_numpy()
    frontier = np.flatnonzero(surplus < 0)
    while len(frontier):
        removed_edges = edges_by_source[
            expand_ranges(offsets[frontier], out_degrees[frontier])[1]
        ]
        affected_nodes = np.unique(
            targets[removed_edges][surplus[targets[removed_edges]] >= 0]
        )
        np.subtract.at(surplus, targets[removed_edges], weights[removed_edges])
        frontier = affected_nodes[surplus[affected_nodes] < 0]
    return pa.table({"node": encoded.dictionary.filter(surplus < 0)})


def _build_edges(ratings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ratings with both endpoints in `nodes`, adding `user` and `movie` structs of `node` and `spare`."""
    endpoints = [
        select_side(nodes, side).select(
            f"{side}_id", struct("node", "spare").alias(side)
        )
        for side in SIDES
    ]
    return _join_on_user_and_movie(ratings.select(USER_MOVIE_KEYS), endpoints, "inner")


def _directed_edge(source: str, target: str) -> Column:
    return struct(
        col(source)["node"].alias("source"),
        col(source)["spare"].alias("source_spare"),
        f"{target}.*",
    )


def _find_ids_to_prune(
    standing: DataFrame, ratings: DataFrame, min_ratings: int
) -> DataFrame:
    """Return the ids below `min_ratings`, plus low-surplus ids that later passes would prune.

    Connected ids with no surplus are pruned together, so each such component is contracted to one
    node, regardless of chain length. Tasks then propagate removals between nodes. Each task sees only
    a subset of the edges and so underestimates the lost ratings: everything it prunes is safe to
    remove, and anything it misses is left to the next pass.
    """
    labelled = standing.withColumn("node", concat_ws(" ", "original_id", "side"))
    candidates = labelled.filter(col("spare") < 2 * min_ratings)
    edges = materialize(_build_edges(ratings, candidates))
    no_surplus_edges = edges.filter(greatest("user.spare", "movie.spare") <= 0)
    components = connected_components(
        no_surplus_edges.select("user.node", "movie.node").toDF(*SIDES)
    )
    members = candidates.join(components, "node", "left").select(
        *ID, coalesce("component", "node").alias("node"), "spare"
    )
    members = materialize(members)
    min_surplus = members.groupBy("node").agg(F.min("spare").alias("spare"))
    nodes = materialize(join_lookup(members.drop("spare"), min_surplus, "node"))

    cross_component_edges = _build_edges(edges, nodes).filter(
        col("user.node") != col("movie.node")
    )
    directed = cross_component_edges.select(
        inline(array(_directed_edge(*SIDES), _directed_edge(*SIDES[::-1])))
    )
    weighted = materialize(directed.groupBy(directed.columns).count())
    partitioned = weighted.repartitionByRange(
        n_parts(weighted.count(), LINKS_PER_TASK), least("source", "node"), "source"
    )
    pruned = (
        partitioned.withColumn("part", spark_partition_id())
        .groupBy("part")
        .applyInArrow(_cascade_removals, "node string")
    )
    pruned = materialize(
        pruned.union(min_surplus.filter(col("spare") < 0).select("node")).distinct()
    )
    return join_lookup(nodes, pruned, "node", "left_semi").select(ID)


def prune_rare(ratings: DataFrame, min_ratings: int = RARE_THRESHOLD) -> DataFrame:
    """Return the largest subset of stored ratings in which every user and movie has at least `min_ratings`.

    Each pass removes the ids below the threshold until none remain. Slow convergence indicates
    cascading removals, so after `PASSES_BEFORE_LOOKAHEAD` passes each pass also looks ahead along them.
    """
    remaining = materialize(
        activity(ratings).select(*ID, (col("n_ratings") - min_ratings).alias("spare"))
    )
    for iteration in count():
        ids_to_prune = remaining.filter(col("spare") < 0).select(ID)
        if ids_to_prune.isEmpty():
            retained_ids = [select_side(remaining.select(ID), side) for side in SIDES]
            return _join_on_user_and_movie(ratings, retained_ids, "left_semi").select(
                ratings.columns
            )
        if iteration >= PASSES_BEFORE_LOOKAHEAD:
            ids_to_prune = materialize(
                _find_ids_to_prune(remaining, ratings, min_ratings)
            )
        remaining = materialize(_after_fall(remaining, ids_to_prune, ratings))
