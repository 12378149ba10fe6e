"""Tests for sequence packing: the least-squares fit, the packing plan, and reconstructing documents from sequences."""

import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matinee.llm import queries
from matinee.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from matinee.llm.packing_plan import (
    enumerate_exact_patterns,
    fit_pattern_counts,
    plan_packing,
)
from matinee.llm.vocabularies import vocabulary_path
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import as_tuples, make_df


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.TRAINING_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_capacities, length)
        insort(
            free_capacities,
            (free_capacities.pop(index) if index < len(free_capacities) else capacity)
            - length,
        )
    return len(free_capacities)


def count_gapless_sequences(chunks: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk["sequence_id"]].append((chunk["offset"], chunk["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("seed", range(4))
def test_fit_satisfies_optimality_conditions(seed):
    histogram = np.random.default_rng(seed).integers(0, 500, 65) * (
        np.arange(65) % 64 > 0
    )
    patterns = enumerate_exact_patterns(histogram > 0)
    fitted = fit_pattern_counts(patterns, histogram, tolerance=1e-6)
    residual = histogram.astype(float)
    for pattern, repeats in fitted:
        np.subtract.at(residual, list(pattern), repeats)
    assert (
        all(sum(pattern) == 64 and repeats >= 0 for pattern, repeats in fitted)
        and len(fitted) < 64
    )
    assert residual[patterns].sum(axis=1).max() < 1e-3
    assert all(abs(residual[list(pattern)].sum()) < 1e-3 for pattern, _ in fitted)


@settings(max_examples=150, deadline=None, database=None)
@given(st.sampled_from([1, 7, 30, 1025, 5000]), st.data())
def test_plan_assigns_every_chunk_exactly_once(capacity, data):
    counts = data.draw(
        st.dictionaries(
            st.integers(1, capacity), st.sampled_from([1, 2, 9, 10**11]), max_size=40
        )
    )
    assigned_counts = Counter()
    for pattern, repeats in plan_packing(counts, capacity).items():
        assert 0 < sum(pattern) <= capacity and repeats > 0
        for length in pattern:
            assigned_counts[length] += repeats
    assert assigned_counts == counts


def test_plan_uses_fewer_sequences_than_best_fit_on_adversarial_input():
    counts = {51: 600, 27: 600, 26: 600, 23: 1800}
    assert plan_packing(counts, 100).total() < best_fit_decreasing(
        list(Counter(counts).elements()), 100
    )


def test_query_covers_every_token_with_few_sequences(
    spark, medium_dir, corpus_sql, ids_of
):
    chunks = queries.packed_documents(spark, medium_dir).toArrow().to_pylist()
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["piece"]):
        chunks_by_doc[chunk["doc_id"]].append(chunk)
    for doc_id, text in corpus_sql("SELECT doc_id, text FROM documents"):
        token_ids = np.array(ids_of(text), "<u4")
        start = 0
        for index, chunk in enumerate(chunks_by_doc[doc_id]):
            assert (chunk["piece"], chunk["start"]) == (index, start) and (
                index == 0 or chunk["length"] == 1024
            )
            assert chunk["ids_crc32"] == crc32(
                token_ids[start : (start := start + chunk["length"])].tobytes()
            )
        assert start == len(token_ids) and len(chunks_by_doc[doc_id]) == ceil(
            len(token_ids) / 1024
        )
    assert count_gapless_sequences(chunks, 1024) <= 1.002 * best_fit_decreasing(
        [row["length"] for row in chunks], 1024
    )


def test_packing_round_trips_edge_case_rows_and_skewed_lengths(
    spark, without_broadcast, ids_of
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, generate_prose(random.Random(2), 3000)),
    ] + [(60, "same row")] * 200
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "length", "offset"
    ).repartition(3)
    chunks = tokenize_and_chunk(
        docs, vocabulary_path(queries.TRAINING_TOKENIZER), 16, 2
    )
    assigned_chunks = assign_chunks_to_sequences(
        with_conflicting_columns(chunks, "offset", "_rank", "count"), 16
    )
    layout = assigned_chunks.toArrow().to_pylist()
    sequences = {
        row[0]: row[1] for row in as_tuples(assemble_sequences(assigned_chunks))
    }
    assert count_gapless_sequences(layout, 16) == len(sequences) and {
        chunk["_rank"] for chunk in layout
    } == {"mine"}
    actual = defaultdict(list)
    expected = defaultdict(list)
    for chunk in sorted(layout, key=lambda chunk: chunk["piece"]):
        actual[chunk["doc_id"]] += sequences[chunk["sequence_id"]][
            chunk["offset"] : chunk["offset"] + chunk["length"]
        ]
    for doc_id, text in rows:
        expected[doc_id] += ids_of(text)
    assert actual == expected


def test_empty_input_returns_no_chunks_and_oversized_chunk_raises(spark):
    assert as_tuples(queries.packing_layout(documents(spark, []))) == []
    with pytest.raises(ValueError, match="2 pieces have no length"):
        assign_chunks_to_sequences(
            make_df(spark, [(3,), (9,), (None,)], "length bigint"), 8
        )
