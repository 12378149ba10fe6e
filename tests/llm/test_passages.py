"""Tests for chaining against the quadratic recurrence, and for passage removal against injected and counted repeats."""

import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import anchors, chaining, passages, queries
from matinee.llm.chaining import Match, align, score_chains, chains
from matinee.llm.passages import find_passages, remove_repeated_passages
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import as_tuples, assert_same_rows, make_df

MATCHES = st.sets(
    st.builds(Match, st.integers(0, 60), st.integers(0, 60), st.integers(1, 9)),
    min_size=1,
    max_size=25,
)


def build_ngram_index(texts: dict[int, str], n_words: int) -> dict[tuple, set]:
    index = defaultdict(set)
    for doc_id, text in texts.items():
        tokens = text.encode().lower().split()
        for start in range(len(tokens) - n_words + 1):
            index[hash(tuple(tokens[start : start + n_words]))].add(doc_id)
    return index


@settings(max_examples=200, deadline=None, database=None)
@given(MATCHES.map(sorted))
def test_chain_scores_match_quadratic_recurrence(matches):
    best_scores = []
    for match in matches:
        gains = [
            score
            - 0.25 * (match.start - prev.end + match.source_start - prev.source_end)
            for prev, score in zip(matches, best_scores)
            if prev.end <= match.start and prev.source_end <= match.source_start
        ]
        best_scores.append(match.size + max([0, *gains]))
    assert [score for score, _ in score_chains(matches, 0.25)] == best_scores
    assert (
        sorted(match for chain in chains(matches, 0.25, 10) for match in chain)
        == matches
    )


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(1, 4), max_size=12)] * 2)
def test_gap_alignment_minimizes_edit_distance(text_gap, source_gap):
    distances = list(range(len(source_gap) + 1))
    for word in text_gap:
        prev_row = distances
        distances = [distances[0] + 1]
        for i, source_word in enumerate(source_gap):
            distances.append(
                min(
                    prev_row[i] + (word != source_word),
                    prev_row[i + 1] + 1,
                    distances[-1] + 1,
                )
            )
    text = np.array([0, *text_gap, 9])
    source = np.array([0, *source_gap, 9])
    blocks = align(
        [Match(0, 0, 1), Match(len(text_gap) + 1, len(source_gap) + 1, 1)],
        text,
        source,
        50,
        4.0,
    )
    assert all(
        (
            text[block.start : block.end]
            == source[block.source_start : block.source_end]
        ).all()
        for block in blocks
    )
    assert (
        sum(first.gap_to(second) for first, second in pairwise(blocks)) == distances[-1]
    )


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(1, 30), max_size=8)] * 4, st.integers(1, 40))
def test_single_match_alignment_respects_upper_bound(
    prefix, suffix, source_prefix, source_suffix, n_shared
):
    shared = range(100, 100 + n_shared)
    text = np.array([*prefix, *shared, *suffix])
    source = np.array([*source_prefix, *shared, *source_suffix])
    matches = [
        Match(len(prefix) + offset, len(source_prefix) + offset, 1)
        for offset in range(n_shared)
    ]
    bounds = chaining.alignment_upper_bounds(
        text, source, *np.array(matches).T, enough=30
    )
    for match, bound in zip(matches, bounds, strict=True):
        blocks = align([match], text, source, 100, 0.5)
        assert blocks[-1].end - blocks[0].start <= bound


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 5), min_size=1, max_size=60), st.integers(1, 20))
def test_seeds_include_leftmost_minimizer_of_each_window(hashes, window):
    config = passages.PassageSearchConfig(seed_words=1, window=window)
    n_hashes = len(hashes)
    _, starts = config.seeds(np.array(hashes, np.uint64), np.arange(n_hashes, 0, -1))
    minimizers = {
        hashes.index(min(hashes[start : start + window]), start)
        for start in range(n_hashes - window + 1)
    }
    assert starts.tolist() == [*range(n_hashes), *sorted(minimizers)]


def test_common_phrases_are_pruned_before_alignment(monkeypatch):
    rng = random.Random(17)
    config = passages.PassageSearchConfig()
    text = words(rng, 260)
    spans = [*((start, 4) for start in range(0, 200, 4)), (200, 60)]
    sources = [
        " ".join(words(rng, 300) + text[start : start + n] + words(rng, 20))
        for start, n in spans
    ]
    seeds = [
        (99, start + i, doc_id, 300 + i)
        for doc_id, (start, n) in enumerate(spans)
        for i in range(n - 3)
    ]
    chained, dense, page_keys = passages._chain_anchors(
        np.array(seeds, anchors.ANCHOR), True, config
    )
    hashes = [passages._hash_text_words(source.encode()) for source in sources]
    size = passages.PAGE_WORDS
    pages = [
        {"source_id": key, "page": n, "words": hashes[key][n * size :][:size].tobytes()}
        for key, n in page_keys
    ]
    monkeypatch.setattr(chaining, "align", align_spy := Mock(wraps=align))
    matches = passages._find_document_matches(
        " ".join(text), chained, dense, pages, config
    )
    assert [
        (match["place"], match["n_words"], match["source_id"]) for match in matches
    ] == [(200, 60, 50)]
    assert len({doc_id for doc_id, _ in page_keys}) == 51 and align_spy.call_count == 1


def test_finds_word_offsets_of_exact_and_fuzzy_passages(spark):
    rng = random.Random(8)
    source = words(rng, 900)
    fuzzy = (
        source[300:330]
        + ["other"]
        + source[331:360]
        + source[362:390]
        + ["two", "more"]
        + source[390:420]
    )
    texts = [
        source,
        words(rng, 17) + source[100:150] + words(rng, 30),
        words(rng, 17) + source[100:149] + words(rng, 30),
        words(rng, 5) + fuzzy + words(rng, 5),
        [word.upper() for word in source[800:] + source[:60]],
        (unique_words := words(rng, 80)) + unique_words,
        source[500:530] + words(rng, 30) + source[560:590],
    ]
    result = find_passages(documents(spark, ["\n ".join(text) for text in texts]))
    assert_same_rows(
        result.select(
            "doc_id", "place", "n_words", "n_equal", "source_id", "source_place"
        ),
        [
            (1, 17, 50, 50, 0, 100),
            (3, 5, 120, 117, 0, 300),
            (4, 0, 100, 100, 0, 800),
            (4, 100, 60, 60, 0, 0),
        ],
    )
    first_match = by_id(result.filter("doc_id = 1"))[1]
    assert "\n ".join(texts[1])[
        first_match["start"] : first_match["end"]
    ] == "\n ".join(source[100:150])


def planted(rng: random.Random, passage: list[str], edit_positions) -> list[str]:
    """Return two texts containing `passage`, the second with random words substituted at `edit_positions`."""
    edited = [
        words(rng, 1)[0] if i in edit_positions else word
        for i, word in enumerate(passage)
    ]
    return [
        " ".join(words(rng, 20) + middle + words(rng, 20))
        for middle in (passage, edited)
    ]


def test_finds_all_passages_with_up_to_20_percent_substitutions(spark):
    rng, texts, expected = random.Random(11), [], []
    for n_words in (50, 60, 75, 100):
        for step in (20, 10, 7, 5):
            strided = range(4, n_words - 4, step)
            for edit_positions in (
                strided,
                *(rng.sample(range(4, n_words - 4, 5), len(strided)) for _ in range(5)),
            ):
                expected.append(
                    (
                        len(texts) + 1,
                        20,
                        n_words,
                        n_words - len(edit_positions),
                        len(texts),
                    )
                )
                texts += planted(rng, words(rng, n_words), edit_positions)
    result = find_passages(documents(spark, texts))
    assert_same_rows(
        result.select("doc_id", "place", "n_words", "n_equal", "source_id"), expected
    )


def test_finds_passage_from_single_seed_when_other_seeds_match_other_documents(spark):
    rng = random.Random(12)
    passage = words(rng, 54)
    texts = [
        " ".join(passage[start : start + 4] + words(rng, 50))
        for start in range(0, 54, 5)
        if start != 25
    ]
    texts += planted(rng, passage, range(4, 54, 5))
    result = find_passages(documents(spark, texts))
    assert as_tuples(result.select("doc_id", "place", "n_words", "source_id")) == [
        (11, 20, 54, 10)
    ]


@pytest.mark.parametrize("part_words", [2**13, 2**25])
def test_finds_frequent_fuzzy_passage_regardless_of_pass_count(
    spark, monkeypatch, part_words
):
    monkeypatch.setattr("matinee.llm.anchors.PASS_WORDS", part_words)
    monkeypatch.setattr("matinee.llm.anchors.BUCKET_WORDS", part_words // 2)
    rng = random.Random(13)
    passage = words(rng, 54)
    texts = [
        " ".join(passage),
        *(planted(rng, passage, range(4, 54, 5))[1] for _ in range(300)),
    ]
    result = find_passages(documents(spark, texts, partitions=2))
    assert_same_rows(
        result.select("doc_id", "n_words", "source_id"),
        [(doc_id, 54, 0) for doc_id in range(1, 301)],
    )


def test_anchors_are_packed_into_compact_blocks(spark, monkeypatch):
    def recording_pass(*args):
        joined = original_pass(*args)
        blocks.extend(packed for (packed,) in as_tuples(joined.select("packed")))
        return joined

    original_pass = anchors._one_pass
    blocks = []
    rng = random.Random(15)
    monkeypatch.setattr(anchors, "_one_pass", recording_pass)
    monkeypatch.setattr(anchors, "BUCKET_WORDS", 2**13)
    ids = [(i - 300) * 2**40 for i in range(400)]
    docs = make_df(
        spark,
        list(zip(ids, 2 * [" ".join(words(rng, 60)) for _ in range(200)])),
        DOCS_SCHEMA,
    )
    result = find_passages(docs).select("doc_id", "source_id", "n_words")
    assert_same_rows(
        result,
        [
            (duplicate_id, source_id, 60)
            for duplicate_id, source_id in zip(ids[200:], ids)
        ],
    )
    assert len(blocks) <= 9 and sum(map(len, blocks)) < 6 * 200 * 60


def test_fetching_pages_in_multiple_passes_gives_same_result(spark, monkeypatch):
    monkeypatch.setattr(passages, "FETCH_WORDS", 1)
    monkeypatch.setattr(
        passages, "_source_pages", fetch_spy := Mock(wraps=passages._source_pages)
    )
    rng = random.Random(16)
    texts = [
        text
        for _ in range(30)
        for text in planted(rng, words(rng, 54), range(4, 54, 5))
    ]
    result = find_passages(documents(spark, texts)).select(
        "doc_id", "n_words", "source_id"
    )
    assert_same_rows(
        result, [(source_id + 1, 54, source_id) for source_id in range(0, 60, 2)]
    )
    assert fetch_spy.call_count == 3


def test_removes_passage_whose_fragments_first_occur_in_different_documents(spark):
    rng = random.Random(9)
    passage = words(rng, 70)
    texts = [
        words(rng, 25) + passage[start : start + 20] + words(rng, 25)
        for start in range(0, 60, 10)
    ]
    texts += [words(rng, 9) + passage + words(rng, 9) for _ in range(6)] + [passage] * 2
    rows = by_id(
        remove_repeated_passages(documents(spark, [" ".join(text) for text in texts]))
    )
    assert [rows[doc_id]["n_removed_words"] for doc_id in range(14)] == [0] * 7 + [
        70
    ] * 7


def test_removes_passage_whose_fragments_occur_earlier_in_source(spark):
    rng = random.Random(14)
    passage = words(rng, 70)
    source = passage[:45] + words(rng, 200) + passage[25:] + words(rng, 200) + passage
    rows = by_id(
        remove_repeated_passages(
            documents(spark, [" ".join(source), " ".join(passage)])
        )
    )
    assert [rows[doc_id]["n_removed_words"] for doc_id in range(2)] == [0, 70]


def test_handles_edge_cases_and_skew_without_broadcast(spark, without_broadcast):
    rng = random.Random(10)
    passage, long_text = (" ".join(words(rng, n)) for n in (60, 40_000))
    cases = [
        (None, passage, passage),
        *[(-1, f"🎬 {passage} first", f"🎬 {passage} first")] * 2,
        *((key, text, text) for key, text in enumerate(EDGE_CASE_TEXTS)),
        *(
            (key, f"é{key} {passage}\n🎬{key}", f"é{key} 🎬{key}")
            for key in range(100, 400)
        ),
        *[(20, passage, "")] * 50,
        (21, f"one id {passage}", "one id "),
        (21, f"{passage} two texts", "two texts"),
        (21, "or three", "or three"),
        (21, None, None),
        (30, long_text, long_text),
        (31, f"before {long_text} after", "before after"),
        (40, "la " * 500, "la " * 500),
        (41, "la " * 700 + "end", "end"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [case[:2] for case in cases], DOCS_SCHEMA),
        "n_removed_words",
        "_edit",
        "place",
    )
    result = remove_repeated_passages(docs.repartition(4)).select(
        "doc_id", "text", "_edit", "place"
    )
    assert_same_rows(
        result,
        [(doc_id, expected_text, "mine", "mine") for doc_id, _, expected_text in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert as_tuples(remove_repeated_passages(documents(spark, []))) == []


def test_query_removes_long_shared_ngrams_and_preserves_other_documents(
    spark, medium_dir, corpus_sql
):
    texts = dict(corpus_sql("SELECT doc_id, text FROM documents"))
    rows = by_id(queries.documents_without_repeats(spark, medium_dir))
    must_change, may_change = (
        {
            doc_id
            for ids in build_ngram_index(texts, n).values()
            for doc_id in ids - {min(ids)}
        }
        for n in (50, 12)
    )
    changed = {doc_id for doc_id, row in rows.items() if row["text"] != texts[doc_id]}
    assert (
        len(must_change) > 50
        and must_change <= changed <= may_change
        and len(changed) < 1.25 * len(must_change)
    )
    assert all(
        len(ids) == 1
        for ids in build_ngram_index(
            {doc_id: row["text"] for doc_id, row in rows.items()}, 50
        ).values()
    )
    for doc_id in changed:
        removed = [
            texts[doc_id][span["start"] : span["end"]]
            for span in rows[doc_id]["removed_spans"]
        ]
        assert len("".join(removed)) == len(texts[doc_id]) - len(rows[doc_id]["text"])
        assert len(" ".join(removed).split()) == rows[doc_id]["n_removed_words"] >= 50
