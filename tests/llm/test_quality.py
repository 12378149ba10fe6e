"""Tests for the quality rules and the weak-label classifier. The low-quality text is intentional and synthetic."""

import random

import numpy as np
import pytest

from matinee.llm import queries
from matinee.llm.quality_classifier import QualityScorer, fit_scorer
from matinee.llm.quality_rules import (
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from matinee.llm.signals import QualitySignals, compute_signals
from matinee.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df


def retention_rate_by_label(rows: dict, corpus_sql) -> dict[int, float]:
    labels = [
        (key, quality)
        for key, quality in corpus_sql("SELECT doc_id, quality FROM labels")
        if key in rows
    ]
    return {
        label: np.mean(
            [rows[key]["kept"] for key, quality in labels if quality == label]
        )
        for label in (0, 1)
    }


@pytest.mark.parametrize(
    "text, expected",
    [
        ("", (0, 0, 0, 0, 0)),
        ("é\N{NO-BREAK SPACE}🎬\x0b<#>\x1c", (2, 7, 3, 0, 0)),
        ("a\n \n \na\na\r\na", (4, 4, 0, 2, 0)),
        ("x x x x x", (5, 5, 0, 0, 0)),
        ("x x x x x x", (6, 6, 0, 0, 6)),
        ("a b c d e 1 a b c d e A b c d e", (16, 16, 0, 0, 10)),
    ],
)
def test_computes_base_signals(text, expected):
    assert compute_signals(text.encode(), text.encode().split()) == expected


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    assert jensen_shannon_distance(np.array([2, 6, 0]), np.array([0.25, 0.75, 0])) == 0
    assert jensen_shannon_distance(np.array([5, 0]), np.array([0, 1.0])) == 1
    assert jensen_shannon_distance(
        np.array([1, 0]), np.array([0.5, 0.5])
    ) == pytest.approx(0.557923, abs=1e-6)


def test_quality_rules_match_reference_sql_and_labels(spark, medium_dir, corpus_sql):
    rows = by_id(queries.quality_verdicts(spark, medium_dir))
    actual = [
        tuple(row[name] for name in ("doc_id", *QualitySignals._fields, "base_failed"))
        for row in rows.values()
    ]
    assert_same_rows(actual, corpus_sql(queries.BASE_RULES_SQL))
    assert not any(row["kept"] and row["base_failed"] for row in rows.values())
    retention = retention_rate_by_label(
        {key: row for key, row in rows.items() if not row["base_failed"]}, corpus_sql
    )
    assert retention[1] >= 0.995 and retention[0] <= 0.15


def test_each_rule_reports_rejection_reason_despite_duplicates(
    spark, without_broadcast
):
    rng = random.Random(3)
    keywords = " ".join(
        word for word in generate_prose(rng, 600).split() if len(word) > 4
    )
    cases = [
        (generate_prose(rng, 60_000), "en", None),
        (generate_prose(rng, 200), None, None),
        (generate_prose(rng, 200), "unheard of", None),
        (" ".join(keywords.split()[:30]), "en", None),
        (keywords, "en", "odd_words"),
        (generate_prose(rng, 200).upper(), None, "odd_characters"),
        (generate_prose(rng, 30) * 3, "en", "repetitive"),
        (generate_prose(rng, 9), "en", "too_short"),
        ("", "en", "too_short"),
        (None, None, "too_short"),
        *[(generate_prose(rng, 200).replace(" ", " | "), "en", "odd_characters")] * 60,
        *((generate_prose(rng, 200), "en", None) for _ in range(40)),
    ]
    docs = with_conflicting_columns(
        make_df(spark, cases, "text string, lang string, wanted string"),
        "kept",
        "_reference",
        "n",
    )
    result = evaluate_quality(docs, fit_references(docs))
    assert result.columns[:5] == ["text", "lang", "wanted", "_reference", "n"]
    expected = [(reason, reason, reason is None) for *_, reason in cases]
    assert_same_rows(result.select("wanted", "reason", "kept"), expected)


def test_mislabelled_text_is_matched_to_correct_language_reference(spark):
    rng = random.Random(4)

    # Each synthetic language is identified by a unique letter appended to its words.
    def generate_text(lang: str) -> str:
        return generate_prose(rng, 300).replace(" ", f"{lang} ")

    corpus = [
        (generate_text(lang), lang)
        for lang in "abcdefghijkl"
        for _ in range(10 + (lang < "i"))
    ]
    references = fit_references(make_df(spark, corpus, "text string, lang string"))
    cases = [
        (generate_text(lang), label, lang)
        for lang in "bijkl"
        for label in (None, "a", "unheard of")
    ]
    result = evaluate_quality(
        make_df(spark, cases, "text string, lang string, wanted string"), references
    )
    expected = [(lang, lang, True) for *_, lang in cases]
    assert_same_rows(result.select("wanted", "reference_lang", "kept"), expected)


@pytest.mark.parametrize("texts", [[], [*EDGE_CASE_TEXTS, "A B C D E F G H I J"]])
def test_only_base_rules_apply_without_references(spark, texts):
    docs = with_conflicting_columns(documents(spark, texts), "lang")
    rows = by_id(evaluate_quality(docs, fit_references(docs))).values()
    assert len(rows) == len(texts)
    assert all(
        row["kept"] != row["base_failed"] and row["class_distance"] is None
        for row in rows
    )


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.6, 0.6, 0.55])
    is_good = rng.random(40_000) < 0.7
    votes = np.where(
        (rng.random((40_000, 5)) < accuracies) == is_good[:, None], GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.25] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes - ABSTAIN).sum(axis=1) >= 0
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > np.mean(majority_vote == is_good) + 0.04
    )


def test_scorer_matches_held_out_labels(spark, medium_dir, corpus_sql):
    retention = retention_rate_by_label(
        by_id(queries.quality_scores(spark, medium_dir)), corpus_sql
    )
    assert retention[1] >= 0.98 and retention[0] <= 0.05


def test_scorer_fitted_on_sample_reloads_and_handles_edge_cases(
    spark, medium_dir, corpus_sql, tmp_path
):
    labelled = corpus_sql(
        "SELECT doc_id, text FROM documents JOIN labels USING (doc_id)"
    )
    unlabelled = corpus_sql(
        "SELECT doc_id, text FROM documents ANTI JOIN labels USING (doc_id)"
    )
    edge_cases = (
        [(None, text) for text in EDGE_CASE_TEXTS]
        + [(-1, "BUY!! NOW!! " * 20_000)]
        + [(-2, "copy ### " * 40)] * 500
    )
    docs = with_conflicting_columns(
        make_df(spark, unlabelled + edge_cases, DOCS_SCHEMA),
        "quality_score",
        "draw",
        "label",
    )
    fit_scorer(docs, max_training_docs=400).save(
        spark, path := str(tmp_path / "scorer.json")
    )
    scorer = QualityScorer.load(spark, path)
    retention = retention_rate_by_label(
        by_id(scorer.score(make_df(spark, labelled, DOCS_SCHEMA))), corpus_sql
    )
    assert (
        retention[1] >= 0.97
        and retention[0] <= 0.1
        and scorer.accuracies["symbols"] > 0.9
    )
    rows = scorer.score(docs).toArrow().to_pylist()
    assert len(rows) == len(unlabelled + edge_cases) and all(
        0 <= row["quality_score"] <= 1 for row in rows
    )
    assert not any(
        row["kept"]
        for row in rows
        if row["doc_id"] in (-1, -2) or not (row["text"] or "").strip()
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["The one and only text."]])
def test_scorer_fits_on_empty_or_tiny_corpus(spark, texts):
    docs = documents(spark, texts)
    assert [row["kept"] for row in by_id(fit_scorer(docs).score(docs)).values()] == [
        bool(text) for text in texts
    ]
