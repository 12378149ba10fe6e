"""Blocking for Jaccard similarity: partition shingle sets into bounded tiles so every similar pair shares one.

An R-tree is local to one task, and querying every tree for every set would be quadratic. These steps
restrict each tile to candidate matches without losing any links:

- A set with more unique shingles than the threshold allows cannot match another set.
- Prefix filtering: two similar sets share one of their rarest shingles (Chaudhuri et al., 2006).
- Each set joins the block (`family`) of a leader that shares such a shingle, and blocks are split into tiles.
- A set is resolved once it needs no further comparison with the other resolved members of its block.
  Other sets that share a prefix shingle are compared in a second pass.

A large cluster of near-duplicates therefore takes linear work, provided most of them link to their leader.

A tile assignment is a row that maps a `doc_id` to a tile as a probe, an indexed set or both. It also
records the tile's `family` if the tile belongs to a single block.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from matinee.llm.tables import store
from matinee.operators.joins import LookupJoin, join_lookup

TILE_KEYS = ["meeting", "row", "column"]
# Target number of sets on each side of a tile; fewer if they exceed `SHINGLES_PER_SET` shingles each.
SETS_PER_TILE = 1024
SHINGLES_PER_SET = 1024


def min_required_overlap(n_shingles: Column, threshold_percent: int) -> Column:
    """Return the minimum number of shingles a set must share with another to reach the similarity threshold."""
    return call_function("div", n_shingles * threshold_percent + 99, lit(100))


def may_link(samples: DataFrame, sizes: DataFrame, threshold_percent: int) -> DataFrame:
    """Flag each `doc_id` in `sizes` with `may_link`, which is false if too many of its shingles are unique to it.

    `samples` holds each set's shingles within one hash range, so a shingle that is unique in the sample
    is unique in the corpus. A narrower range prunes fewer sets, but never causes false negatives.
    """
    shingles = samples.select("doc_id", explode("shingles").alias("shingle"))
    doc_id_bounds = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
    )
    unique_counts = (
        doc_id_bounds.filter(col("doc_id") == col("last_id"))
        .groupBy("doc_id")
        .agg(count("*").alias("n_own"))
    )
    has_min_overlap = col("n_shingles") - zeroifnull("n_own") >= min_required_overlap(
        col("n_shingles"), threshold_percent
    )
    return sizes.join(unique_counts, "doc_id", "left").select(
        "doc_id", has_min_overlap.alias("may_link")
    )


def _shared_prefix_shingles(
    shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return each set's prefix shingles that occur in other sets. `standing` is lowest for the most typical sets."""
    shingles = shingle_sets.select(
        "doc_id", "n_shingles", explode("shingles").alias("shingle")
    )
    shared_counts = shingles.groupBy("shingle").count().filter(col("count") > 1)
    doc_window = Window.partitionBy("doc_id")
    ranked = LookupJoin.salted(shingles, "shingle")(shingles, shared_counts).withColumn(
        "place", row_number().over(doc_window.orderBy(desc("count"), "shingle"))
    )
    prefixes = ranked.filter(
        col("place") >= min_required_overlap(col("n_shingles"), threshold_percent)
    )
    unique_fraction = 1 - F.max("place").over(doc_window) / col("n_shingles")
    return prefixes.select(
        "doc_id",
        "shingle",
        greatest(col("n_shingles") / SHINGLES_PER_SET, lit(1.0)).alias("weight"),
        struct(unique_fraction.alias("own_share"), "doc_id").alias("standing"),
    )


def _partition_count(weight: Column, sets_per_tile: int) -> Column:
    return ceil(F.sum(weight) / sets_per_tile)


def _hash_partition_id(count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(count_col))


def _explode_partition_ids(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


@dataclass(frozen=True)
class Blocking:
    """Candidate sets grouped into blocks (`members`), and their shared prefix shingles (`held`)."""

    members: DataFrame
    held: DataFrame
    tile_sets: int

    @classmethod
    def of(
        cls,
        shingle_sets: DataFrame,
        threshold_percent: int,
        sets_per_tile: int = SETS_PER_TILE,
    ) -> "Blocking":
        """Build the blocks from a materialised DataFrame of `doc_id`, `n_shingles` and `shingles`."""
        prefixes = store(_shared_prefix_shingles(shingle_sets, threshold_percent))
        leaders = prefixes.groupBy("shingle").agg(
            F.min("standing").alias("leader"), count("*").alias("n_holders")
        )
        shared_prefixes = store(
            LookupJoin.salted(prefixes, "shingle")(
                prefixes, leaders.filter(col("n_holders") > 1)
            )
        )
        doc_leaders = store(
            shared_prefixes.groupBy("doc_id", "weight").agg(
                F.min("leader")["doc_id"].alias("leader")
            )
        )
        # One step of pointer jumping (to the leader's leader) keeps a large cluster from splitting into many blocks.
        leader_blocks = doc_leaders.select(
            col("doc_id").alias("leader"), col("leader").alias("family")
        )
        members = store(
            join_lookup(doc_leaders, leader_blocks, "leader").drop("leader")
        )
        partition_counts = members.groupBy("family").agg(
            _partition_count(col("weight"), sets_per_tile).alias("n_parts")
        )
        return cls(
            store(join_lookup(members, partition_counts, "family")),
            shared_prefixes.select("doc_id", "shingle"),
            sets_per_tile,
        )

    def family_tiles(self) -> DataFrame:
        """Return first-pass tile assignments: each partition of a block, plus the leader, is compared with itself."""
        non_leaders = self.members.filter(col("doc_id") != col("family")).select(
            "family", _hash_partition_id("n_parts"), "doc_id"
        )
        leaders = (
            self.members.select("family", "n_parts")
            .distinct()
            .select("family", _explode_partition_ids("n_parts"), "family")
        )
        assignments = (
            non_leaders.union(leaders)
            .toDF("family", "row", "doc_id")
            .withColumn("meeting", col("family"))
        )
        return assignments.withColumns(
            {"column": col("row"), "is_probe": lit(True), "is_indexed": lit(True)}
        )

    def remaining_tiles(self, linked_to_leader: DataFrame) -> DataFrame:
        """Return second-pass tile assignments, given the (`doc_id`, `family`) pairs linked in the first pass.

        A side is either the resolved or the unresolved members of a block. A pair of sides (`meeting`)
        includes only members that share a prefix shingle with the other side, and gets one tile per
        pair of partitions.
        """
        linked = linked_to_leader.distinct().withColumn("is_linked", lit(True))
        is_resolved = (col("n_parts") == 1) | col("is_linked").isNotNull()
        side = concat(
            col("family").cast("string"), when(is_resolved, "+").otherwise("-")
        ).alias("side")
        sides = self.members.join(linked, ["doc_id", "family"], "left").select(
            "doc_id", "weight", side
        )
        postings = store(self.held.join(sides, "doc_id"))

        shingle_sides = postings.select(
            "shingle", col("side").alias("other")
        ).distinct()
        side, other_side = col("side"), col("other")
        candidates = store(
            LookupJoin.salted(postings, "shingle")(postings, shingle_sides)
            .filter((side != other_side) | side.endswith("-"))
            .select(
                "doc_id",
                "weight",
                concat_ws(
                    " ", least(side, other_side), greatest(side, other_side)
                ).alias("meeting"),
                (side <= other_side).alias("is_left"),
                (side >= other_side).alias("is_right"),
            )
            .distinct()
        )
        return self._seats(candidates)

    def _seats(self, candidates: DataFrame) -> DataFrame:
        grid_sizes = candidates.groupBy("meeting").agg(
            _partition_count(when(col("is_left"), col("weight")), self.tile_sets).alias(
                "n_rows"
            ),
            _partition_count(
                when(col("is_right"), col("weight")), self.tile_sets
            ).alias("n_columns"),
        )
        with_grid_size = join_lookup(candidates, grid_sizes, "meeting")
        left = with_grid_size.filter("is_left").withColumn(
            "row", _hash_partition_id("n_rows")
        )
        right = with_grid_size.filter("is_right").withColumn(
            "column", _hash_partition_id("n_columns")
        )
        # A self-join needs only the upper triangle, and assigns each set to its diagonal tile just once.
        row = col("row")
        column = col("column")
        is_self_join = col("is_left") & col("is_right")
        probes = left.withColumn("column", _explode_partition_ids("n_columns")).filter(
            ~is_self_join | (row <= column)
        )
        indexed = right.withColumn("row", _explode_partition_ids("n_rows")).filter(
            ~is_self_join | (row < column)
        )
        return (
            probes.select(
                *TILE_KEYS, "doc_id", lit(True), is_self_join & (row == column)
            )
            .union(indexed.select(*TILE_KEYS, "doc_id", lit(False), lit(True)))
            .toDF(*TILE_KEYS, "doc_id", "is_probe", "is_indexed")
            .withColumn("family", lit(None).cast("long"))
        )
