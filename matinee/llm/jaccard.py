"""Exact Jaccard self-join of documents on word shingles, using R-trees over count vectors.

Documents with identical shingle sets form an equivalence class, represented in the join by its first
document. `jaccard_blocking` assigns the representatives to tiles, and `count_tree` joins each tile.
Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, xxhash64
from xxhash import xxh3_128_hexdigest

from matinee.llm.batches import text_or_empty, with_arrow_columns
from matinee.llm.count_tree import CountTree
from matinee.llm.jaccard_blocking import TILE_KEYS, SETS_PER_TILE, Blocking, may_link
from matinee.llm.tables import store, materialise_result, with_texts
from matinee.llm.words import hash_words, to_utf8_bytes, hash_ngrams
from matinee.operators.components import connected_components
from matinee.operators.joins import LookupJoin
from matinee.operators.ranking import top_per_group
from matinee.sizes import broadcast_if_small

# Fraction of shingles sampled for prefiltering, as a multiple of the maximum Jaccard distance between similar sets.
SAMPLE_MARGIN = 2
_ROW_KEYS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are similar if their word shingle sets satisfy 100 * intersection >= `percent` * union."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must lie between 1 and 100"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a text, after lowercasing ASCII letters.

        A text with fewer than `shingle_words` words produces a single shingle, or none if it has no words.
        """
        words = hash_words(text.lower().split())
        hashes = np.sort(hash_ngrams(words, min(self.shingle_words, len(words))))
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def _prefilter_documents(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per document, with the `digest` of its shingle set and its prefilter flags.

    `is_first` marks class representatives, and `may_link` marks those that are candidates for the join.
    """
    sample_cutoff = round(256 * SAMPLE_MARGIN * (1 - similarity.percent / 100))

    def compute_sketches(batch: pa.Array) -> list:
        sets = [similarity.shingles(text) for text in to_utf8_bytes(batch)]
        # 48 bits are enough here, since a collision can only retain a set that might otherwise have been pruned.
        samples = [
            shingles[(shingles & 255) < sample_cutoff] >> 16 for shingles in sets
        ]
        return [
            [xxh3_128_hexdigest(shingles.tobytes()) for shingles in sets],
            list(map(len, sets)),
            samples,
        ]

    sketch_schema = "digest string, n_shingles bigint, shingles array<bigint>"
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    sketches = store(
        with_arrow_columns(
            hashed, ["text"], compute_sketches, sketch_schema, drop=["text"]
        )
    )
    min_hash_row = F.min(struct("text_hash", "digest", "n_shingles")).alias("row")
    deduplicated = sketches.groupBy("doc_id").agg(
        min_hash_row, count("*").alias("n_rows")
    )
    documents = store(deduplicated.select("doc_id", "n_rows", "row.*"))
    first_doc = F.min(struct(*_ROW_KEYS, "n_shingles")).alias("first")
    representatives = store(
        documents.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(first_doc)
        .select("first.*")
    )

    samples = sketches.join(
        broadcast_if_small(representatives.select(_ROW_KEYS)), _ROW_KEYS, "left_semi"
    )
    flags = may_link(samples, representatives, similarity.percent).withColumn(
        "is_first", lit(True)
    )
    return documents.join(flags, "doc_id", "left")


@dataclass(frozen=True)
class _Corpus:
    """Documents with their prefilter flags, and the full shingle sets of the join candidates."""

    documents: DataFrame
    sets: DataFrame
    percent: int

    @classmethod
    def of(cls, docs: DataFrame, similarity: SimilarityConfig) -> "_Corpus":
        def compute_shingles(batch: pa.Array) -> list:
            return [[similarity.shingles(text) for text in to_utf8_bytes(batch)]]

        texts = docs.select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        ).dropna()
        documents = materialise_result(
            docs.sparkSession, lambda: _prefilter_documents(texts, similarity)
        )
        candidates = with_texts(
            documents.filter("may_link").select("doc_id", "n_shingles"), texts
        )
        deduped = top_per_group(candidates, "doc_id", [xxhash64("text")], 1)
        sets = with_arrow_columns(
            deduped,
            ["text"],
            compute_shingles,
            "shingles array<bigint>",
            drop=["text", "pos"],
        )
        return cls(documents, store(sets), similarity.percent)

    @property
    def classes(self) -> DataFrame:
        return self.documents.filter("is_first").select("digest", "doc_id")

    def join_tiles(
        self, assignments: DataFrame, search_fn: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Build a `CountTree` for each tile and apply `search_fn` to it. Sets are numbered in `doc_id` order."""
        percent = self.percent

        def join_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            indexed, probes = (
                np.flatnonzero(tile[flag].to_numpy())
                for flag in ("is_indexed", "is_probe")
            )
            shingles = pc.list_flatten(tile["shingles"]).to_numpy()
            return search_fn(
                tile,
                CountTree(tile["n_shingles"].to_numpy(), shingles, indexed, percent),
                probes,
            )

        return (
            assignments.join(self.sets, "doc_id")
            .groupBy(TILE_KEYS)
            .applyInArrow(join_tile, schema)
        )

    def labelled(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Join `label_col` from `labels` onto each document by `digest`. Documents with no shingles use their own id."""
        joined = LookupJoin.salted(self.documents, "digest")(
            self.documents, labels, "left"
        )
        return joined.select(
            "doc_id",
            "n_shingles",
            coalesce(label_col, "doc_id").alias(label_col),
            "n_rows",
        )


_STAR_EDGES_SCHEMA = "doc_id bigint, least_id bigint, family bigint"
_PAIRS_SCHEMA = "doc_id bigint, other_id bigint, n_common bigint, n_union bigint"


def _find_star_edges(tile: pa.Table, tree: CountTree, probes: np.ndarray) -> pa.Table:
    """Return an edge from each set to the minimum id of its connected component within the tile.

    `family` is the family leader's id if the leader is in that component, and null otherwise.
    """
    ids = tile["doc_id"].to_numpy()
    labels = tree.component_labels(probes)
    leader_labels = labels[ids == tile["family"][0].as_py()]
    family = pc.if_else(np.isin(labels, leader_labels), tile["family"], None)
    return pa.table({"doc_id": ids, "least_id": ids[labels], "family": family})


def _find_tile_pairs(tile: pa.Table, tree: CountTree, probes: np.ndarray) -> pa.Table:
    ids = tile["doc_id"].to_numpy()

    def iter_pairs() -> Iterator[np.ndarray]:
        yield np.empty((4, 0), np.int64)
        for member, candidates in tree.candidates(probes):
            similar, n_common = tree.verify(member, candidates)
            pair_ids = (
                ids[np.minimum(similar, member)],
                ids[np.maximum(similar, member)],
            )
            yield np.stack(
                [
                    *pair_ids,
                    n_common,
                    tree.sizes[similar] + tree.sizes[member] - n_common,
                ]
            )

    return pa.table(
        list(np.hstack(list(iter_pairs()))),
        ["doc_id", "other_id", "n_common", "n_union"],
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = SETS_PER_TILE,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of classes, and each document's `class_id` (the minimum id with the same shingle set).

    Each pair has the class ids `doc_id` < `other_id`, plus `n_common` and `n_union`. Every pair is listed,
    so the output is quadratic in the size of a near-duplicate group. `group_near_duplicates` avoids
    enumerating the pairs, and documents how nulls, empty texts and duplicate ids are handled.
    """
    corpus = _Corpus.of(docs, similarity)
    blocking = Blocking.of(corpus.sets, similarity.percent, tile_sets)
    passes = (
        blocking.family_tiles(),
        blocking.remaining_tiles(blocking.members.select("doc_id", "family").limit(0)),
    )
    first_pass, second_pass = (
        corpus.join_tiles(assignments, _find_tile_pairs, _PAIRS_SCHEMA)
        for assignments in passes
    )
    classes = corpus.classes.select("digest", col("doc_id").alias("class_id"))
    return first_pass.union(second_pass).distinct(), corpus.labelled(
        classes, "class_id"
    ).drop("n_rows")


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Group documents into the connected components of the similarity graph.

    Returns one row per `doc_id`, with `n_shingles`, `component_id` (the minimum id in its component)
    and `n_rows` (the number of input rows with that `doc_id`).

    A text that is null or has no words matches nothing, and long texts are not truncated. The threshold
    is inclusive. Rows with a null id are excluded. Rows that share an id count as one document, using
    the text with the smallest hash. Other columns are ignored.
    """

    def build_groups() -> DataFrame:
        corpus = _Corpus.of(docs, similarity)
        blocking = Blocking.of(corpus.sets, similarity.percent, tile_sets)
        first_pass = store(
            corpus.join_tiles(
                blocking.family_tiles(), _find_star_edges, _STAR_EDGES_SCHEMA
            )
        )
        second_pass = corpus.join_tiles(
            blocking.remaining_tiles(first_pass.select("doc_id", "family").dropna()),
            _find_star_edges,
            _STAR_EDGES_SCHEMA,
        )
        components = connected_components(
            first_pass.union(second_pass).select("doc_id", "least_id")
        )
        class_components = corpus.classes.join(
            components, col("doc_id") == col("node"), "left"
        )
        labels = class_components.select(
            "digest", coalesce("component", "doc_id").alias("component_id")
        )
        return corpus.labelled(labels, "component_id")

    return materialise_result(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the minimum `doc_id`.

    All columns are preserved, and rows with a null id are kept.
    """
    groups = group_near_duplicates(docs, similarity)
    is_representative = col("doc_id") == col("component_id")
    has_duplicate_id = col("n_rows") > 1
    excluded_ids = broadcast_if_small(
        groups.filter(~is_representative | has_duplicate_id).select("doc_id")
    )
    unique_docs = docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
    duplicate_ids = groups.filter(is_representative & has_duplicate_id)
    if duplicate_ids.isEmpty():
        return unique_docs
    hashed = docs.select(
        "doc_id", xxhash64(text_or_empty()).alias("text_hash"), struct("*").alias("row")
    )
    deduped = (
        hashed.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_by("row", "text_hash").alias("row"))
    )
    return unique_docs.union(deduped.select("row.*"))
