"""Tests for the Jaccard similarity join against a brute-force comparison of all pairs of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest

from matinee.llm import queries
from matinee.llm.count_tree import CountTree
from matinee.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from matinee.llm.jaccard_blocking import Blocking
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    with_conflicting_columns,
    words,
)
from tests.support import as_tuples, assert_same_rows, make_df


def shingle_set(text: str | None, n: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + n])
        for start in range(max(len(tokens) - n + 1, bool(tokens)))
    )


def brute_force_similar_pairs(sets: list, threshold_percent: int) -> list[tuple]:
    sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b, overlap, union)
        for a, b, overlap, union in sizes
        if overlap and 100 * overlap >= threshold_percent * union
    ]


def label_components(n_nodes: int, edges: list[tuple]) -> list[int]:
    labels = list(range(n_nodes))
    for a, b, *_ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts() -> list[str | None]:
    """Generate borderline clusters, a chain of sliding windows, texts with shared passages, and pairs at the threshold."""
    rng, texts = random.Random(4), []
    for length, n_copies in ((120, 60), (40, 25), (400, 6)):
        original = words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 4))
            for _ in range(n_copies)
        ]
    source_words = words(rng, 400)
    passages = [words(rng, 25) for _ in range(7)]
    texts += [source_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [sum(rng.sample(passages, 5), []) for _ in range(40)] + [
        passages[0] + words(rng, 30) for _ in range(20)
    ]
    texts += [
        (full_text := words(rng, 23)),
        full_text[:20],
        (full_text := words(rng, 23)),
        full_text[:19],
        ["Short"],
        ["sHORT"],
    ]
    texts += [rng.choices("ab", k=rng.randint(3, 40)) for _ in range(30)]
    texts = [" ".join(text) for text in texts] + EDGE_CASE_TEXTS * 2 + ["É", "é"]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "percent, n_indexed", [(50, 300), (85, 300), (100, 300), (70, 120), (70, 0)]
)
def test_count_tree_finds_all_similar_pairs_with_few_false_positives(
    percent, n_indexed
):
    rng = np.random.default_rng(percent)
    centres = [rng.integers(-(2**62), 2**62, rng.integers(1, 90)) for _ in range(25)]
    sets = [
        {centre[0], *rng.choice(centre, 3 * len(centre))} for centre in centres * 12
    ]
    tokens = np.array([token for token_set in sets for token in token_set])
    tree = CountTree(
        np.array(list(map(len, sets))), tokens, np.arange(n_indexed), percent
    )
    probes = np.arange(n_indexed % 300, 300)
    candidates = list(tree.candidates(probes))
    actual = [
        tuple(sorted((probe, match_id)))
        for probe, candidate_ids in candidates
        for match_id in tree.verify(probe, candidate_ids)[0]
    ]
    expected = [
        pair[:2]
        for pair in brute_force_similar_pairs(sets, percent)
        if pair[0] < n_indexed and pair[1] in probes
    ]
    assert sorted(actual) == expected and sum(
        len(candidate_ids) for _, candidate_ids in candidates
    ) <= 0.1 * n_indexed * len(probes)
    assert tree.component_labels(probes).tolist() == label_components(300, expected)


def test_query_matches_reference_sql(spark, medium_dir, corpus_sql):
    expected = corpus_sql(queries.NEAR_DUPLICATE_COMPONENTS_SQL)
    assert_same_rows(queries.near_duplicate_components(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "similarity, tile_sets",
    [(SimilarityConfig(4, 85), 7), (SimilarityConfig(5, 80), 1024)],
)
def test_groups_are_exact_regardless_of_tile_size(spark, similarity, tile_sets):
    texts = make_near_duplicate_texts()
    sets = [shingle_set(text, similarity.shingle_words) for text in texts]
    labels = label_components(
        len(sets), brute_force_similar_pairs(sets, similarity.percent)
    )
    expected = [
        (doc_id, len(sets[doc_id]), label, 1) for doc_id, label in enumerate(labels)
    ]
    assert_same_rows(
        group_near_duplicates(documents(spark, texts), similarity, tile_sets), expected
    )


def test_pairs_and_equivalence_classes_are_complete_without_broadcast(
    spark, without_broadcast
):
    texts = make_near_duplicate_texts()
    sets = [shingle_set(text, 4) for text in texts]
    class_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    pairs, members = find_similar_pairs(
        documents(spark, texts), SimilarityConfig(4, 85), tile_sets=16
    )
    assert_same_rows(
        pairs,
        [
            pair
            for pair in brute_force_similar_pairs(sets, 85)
            if {pair[0], pair[1]} <= set(class_ids)
        ],
    )
    assert_same_rows(
        members,
        [
            (doc_id, len(sets[doc_id]), class_id)
            for doc_id, class_id in enumerate(class_ids)
        ],
    )


def test_large_near_duplicate_group_needs_about_one_tile_assignment_per_document(
    spark, monkeypatch
):
    rng, assignment_counts = random.Random(6), []
    for method_name in ("family_tiles", "remaining_tiles"):

        def count_assignments(*args, original_method=getattr(Blocking, method_name)):
            assignment_counts.append((assignments := original_method(*args)).count())
            return assignments

        monkeypatch.setattr(Blocking, method_name, count_assignments)
    original = words(rng, 200)
    docs = documents(spark, [" ".join(original + words(rng, 2)) for _ in range(1500)])
    assert {row[2] for row in as_tuples(group_near_duplicates(docs, tile_sets=50))} == {
        0
    }
    assert sum(assignment_counts) < 1.1 * 1500


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = " ".join(words(random.Random(7), 60_000))
    retained_rows = [
        (1, long_text),
        (3, "thrice"),
        (5, None),
        (6, None),
        (7, ""),
        (None, "thrice"),
        (None, "thrice"),
    ]
    duplicate_rows = [
        (2, long_text + " more"),
        (3, "thrice"),
        (3, "thrice"),
        (4, "THRICE"),
        (4, "Thrice"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, retained_rows + duplicate_rows, DOCS_SCHEMA),
        "component_id",
        "row",
        "digest",
    )
    assert_same_rows(
        drop_near_duplicates(docs),
        [(*row, "mine", "mine", "mine") for row in retained_rows],
    )


def test_empty_input_returns_no_groups(spark):
    assert as_tuples(group_near_duplicates(documents(spark, []))) == []
