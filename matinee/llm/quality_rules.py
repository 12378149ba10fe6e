"""Quality rules based on how far a document diverges from the reference distributions for its language.

Two histograms are compared with the reference by Jensen-Shannon distance: one of character classes,
and one of the language's most common words with an extra bin for all other words.
"""

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    median,
    octet_length,
    struct,
    xxhash64,
)

from matinee.llm.batches import (
    arrow_schema,
    limit_arrow_batch_size,
    text_or_empty,
    with_arrow_columns,
)
from matinee.llm.signals import SIGNALS_SCHEMA, SYMBOLS, compute_signals
from matinee.llm.tables import store, unused_column_name
from matinee.llm.words import code_points, to_utf8_bytes
from matinee.operators.joins import join_lookup
from matinee.operators.ranking import collect_ordered, top_per_group

CHAR_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
# Looked up by Unicode category, falling back to the category's first letter.
CHAR_CLASS_BY_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}
N_COMMON_WORDS = 24
COMMON_WORD_PATTERN = r"^[\p{L}\p{M}]+$"
MAX_COMMON_WORD_BYTES = 32
MAX_BUFFERED_WORDS = 2**19
VERDICT_SCHEMA = (
    f"{SIGNALS_SCHEMA}, base_failed boolean, kept boolean, reason string, "
    "reference_lang string, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class DistanceLimit:
    """Maximum allowed distance: sqrt(long_text**2 + noise / n_words), since short texts have more sampling noise.

    Texts under `min_words` words always pass because their histograms are unreliable.
    """

    long_text: float
    noise: float
    min_words: int

    def is_exceeded(self, distance: float | None, n_words: int) -> bool:
        """Return whether `distance` exceeds the limit, or False if it is None."""
        return (
            n_words >= self.min_words
            and ((distance or 0) ** 2 - self.long_text**2) * n_words > self.noise
        )


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules (length and repetition) and for the two distances."""

    min_words: int = 10
    max_repeat_percent: int = 20
    classes: DistanceLimit = DistanceLimit(long_text=0.16, noise=2.5, min_words=10)
    words: DistanceLimit = DistanceLimit(long_text=0.21, noise=5.0, min_words=50)


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Return the Jensen-Shannon distance, from 0 for proportional histograms to 1 for disjoint ones."""
    probs = np.stack([counts / counts.sum(), reference / reference.sum()])
    ratios = np.divide(
        probs, probs.mean(axis=0), out=np.ones_like(probs), where=probs > 0
    )
    return max(0.0, float((probs * np.log2(ratios)).sum()) / 2) ** 0.5


def _character_class(character: str) -> str:
    if character.isspace():
        return "space"
    category = "S" if character in SYMBOLS else unicodedata.category(character)
    return CHAR_CLASS_BY_CATEGORY.get(category) or CHAR_CLASS_BY_CATEGORY.get(
        category[0], "other"
    )


def _class_histograms(texts: pa.Array) -> list[np.ndarray]:
    points_per_text = [code_points(text) for text in texts.to_pylist()]
    class_lookup = np.zeros(0x110000, np.uint8)
    for points in points_per_text:
        class_lookup[points] = 1
    for point in np.flatnonzero(class_lookup):
        class_lookup[point] = CHAR_CLASSES.index(_character_class(chr(point)))
    return [
        np.bincount(class_lookup[points], minlength=len(CHAR_CLASSES))
        for points in points_per_text
    ]


def _word_histogram(words: list[bytes], bins: dict[bytes, int]) -> np.ndarray:
    bin_indices = bytes(map(bins.get, words, repeat(N_COMMON_WORDS)))
    return np.bincount(
        np.frombuffer(bin_indices, np.uint8), minlength=N_COMMON_WORDS + 1
    )


def _build_word_bins(common_words: list[str] | None) -> dict[bytes, int]:
    return {word.encode(): index for index, word in enumerate(common_words or [])}


def _index_by_language(languages: list[str], values: pa.Array) -> dict:
    """Map each language to its value in a column that is constant per language, converting each value only once."""
    row_by_language = {language: row for row, language in enumerate(languages)}
    return {language: values[row].as_py() for language, row in row_by_language.items()}


def _find_common_words(texts: DataFrame) -> DataFrame:
    """Find each language's top words by document frequency, pre-aggregating per partition before the shuffle."""
    limit_arrow_batch_size(texts.sparkSession)
    counts_ddl = "lang string, word string, n_docs bigint"
    schema = arrow_schema(counts_ddl)

    def flush_counters(counters: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        while counters:
            language, counter = counters.popitem()
            yield pa.record_batch(
                [[language] * len(counter), list(counter), list(counter.values())],
                schema,
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = defaultdict(Counter)
        for batch in batches:
            for language, text in zip(
                batch["lang"].to_pylist(), to_utf8_bytes(batch["text"])
            ):
                counters[language].update(set(text.lower().split()))
            if sum(map(len, counters.values())) > MAX_BUFFERED_WORDS:
                yield from flush_counters(counters)
        yield from flush_counters(counters)

    is_word = (octet_length("word") <= MAX_COMMON_WORD_BYTES) & col("word").rlike(
        COMMON_WORD_PATTERN
    )
    doc_freqs = (
        texts.mapInArrow(count_partition, counts_ddl)
        .filter(is_word)
        .groupBy("lang", "word")
        .agg(F.sum("n_docs").alias("n"))
    )
    top_words = top_per_group(
        doc_freqs.filter(col("n") > 1), "lang", [desc("n"), "word"], N_COMMON_WORDS
    )
    return store(
        top_words.groupBy("lang").agg(
            collect_ordered("word")["word"].alias("common_words")
        )
    )


def _compute_profiles(
    languages: pa.Array, texts: pa.Array, common_words: pa.Array
) -> list:
    lang_codes = languages.to_pylist()
    bins = {
        language: _build_word_bins(words)
        for language, words in _index_by_language(lang_codes, common_words).items()
    }
    word_histograms = [
        _word_histogram(text.lower().split(), bins[language])
        for language, text in zip(lang_codes, to_utf8_bytes(texts))
    ]
    shares = [
        [counts / max(1, counts.sum()) for counts in histograms]
        for histograms in (_class_histograms(texts), word_histograms)
    ]
    return [[counts.sum() for counts in word_histograms], *shares]


def fit_references(
    docs: DataFrame, min_docs: int = 10, min_words: int = 50
) -> DataFrame:
    """Return common words and histograms for each `lang` with at least `min_docs` distinct texts of `min_words` or more words.

    Histograms use all qualifying documents, deduplicated. The character class histogram uses medians,
    which are robust to outliers, so references can be fitted on the unfiltered corpus being evaluated.
    """
    texts = docs.select("lang", "text").dropna()
    vocabulary = _find_common_words(texts)
    with_vocabulary = join_lookup(texts, vocabulary, "lang", "left").withColumn(
        "text_hash", xxhash64("text")
    )
    profile_schema = "n_words bigint, classes array<float>, words array<float>"
    profiles = with_arrow_columns(
        with_vocabulary,
        ["lang", "text", "common_words"],
        _compute_profiles,
        profile_schema,
        drop=["text", "common_words"],
    )
    deduplicated = profiles.filter(col("n_words") >= min_words).dropDuplicates(
        ["lang", "text_hash"]
    )
    # Rounding leaves at most 1,001 distinct values, which bounds the memory needed for an exact median.
    medians = [
        median(F.round(col("classes")[index], 3)) for index in range(len(CHAR_CLASSES))
    ]
    means = [
        F.round(avg(col("words")[index]), 6) for index in range(N_COMMON_WORDS + 1)
    ]
    references = deduplicated.groupBy("lang").agg(
        count("*").alias("n_docs"),
        array(medians).alias("class_shares"),
        array(means).alias("word_shares"),
    )
    return store(
        references.filter(col("n_docs") >= min_docs).join(vocabulary, "lang", "left")
    )


def _reference_distance(counts: np.ndarray, shares: list[float] | None) -> float | None:
    return (
        jensen_shannon_distance(counts, np.array(shares))
        if counts.any() and any(shares or [])
        else None
    )


class _ReferenceComparison(NamedTuple):
    reference_lang: str | None = None
    class_distance: float | None = None
    word_distance: float | None = None

    def fault(self, rules: QualityRules, n_words: int) -> str | None:
        if rules.classes.is_exceeded(self.class_distance, n_words):
            return "odd_characters"
        return (
            "odd_words"
            if rules.words.is_exceeded(self.word_distance, n_words)
            else None
        )


def _compare_to_reference(
    words: list[bytes], class_counts: np.ndarray, reference: dict
) -> _ReferenceComparison:
    word_counts = _word_histogram(words, _build_word_bins(reference["common_words"]))
    distances = _reference_distance(
        class_counts, reference["class_shares"]
    ), _reference_distance(word_counts, reference["word_shares"])
    return _ReferenceComparison(reference["lang"], *distances)


def _evaluate_document(
    text: bytes,
    class_counts: np.ndarray,
    lang_reference: dict | None,
    all_references: list[dict],
    rules: QualityRules,
) -> tuple:
    signals = compute_signals(text, text.split())
    words = text.lower().split()
    nearest = (
        _compare_to_reference(words, class_counts, lang_reference)
        if lang_reference
        else _ReferenceComparison()
    )
    if signals.n_words < rules.min_words:
        return *signals, True, False, "too_short", *nearest
    if 100 * signals.n_repeat_words > rules.max_repeat_percent * signals.n_words:
        return *signals, True, False, "repetitive", *nearest
    if not lang_reference or nearest.fault(rules, signals.n_words):
        comparisons = [
            *(
                _compare_to_reference(words, class_counts, other)
                for other in all_references
                if other != lang_reference
            ),
            nearest,
        ]
        nearest = min(
            comparisons,
            key=lambda comparison: (
                1 if comparison.word_distance is None else comparison.word_distance
            ),
        )
    failure_reason = nearest.fault(rules, signals.n_words)
    return *signals, False, failure_reason is None, failure_reason, *nearest


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    rules: QualityRules = QualityRules(),
    keep_text: bool = True,
) -> DataFrame:
    """Add the `VERDICT_SCHEMA` columns: quality signals, the `kept` flag, the rejection reason and the distances.

    Null or empty texts have no words or distances and fail the base rules; long texts are not truncated.
    To avoid penalising mislabelled documents, the nearest reference is used if `lang` is null, has no
    reference or is a poor fit. With no references, only the base rules apply. A distance equal to its
    limit passes. Rows are evaluated independently, including duplicates. Existing columns are preserved
    unless an output column of the same name replaces them.
    """
    all_references = [
        row.asDict() for row in references.orderBy(desc("n_docs"), "lang").collect()
    ]

    def evaluate_batch(
        languages: pa.Array, texts: pa.Array, row_references: pa.Array
    ) -> list:
        lang_codes = languages.to_pylist()
        reference_by_lang = _index_by_language(lang_codes, row_references)
        rows = zip(lang_codes, to_utf8_bytes(texts), _class_histograms(texts))
        return list(
            zip(
                *(
                    _evaluate_document(
                        text,
                        class_counts,
                        reference_by_lang[lang],
                        all_references,
                        rules,
                    )
                    for lang, text, class_counts in rows
                )
            )
        )

    reference_col = unused_column_name(docs, "reference")
    joined = join_lookup(
        docs,
        references.select("lang", struct("*").alias(reference_col)),
        "lang",
        "left",
    )
    input_cols = ["lang", text_or_empty(), reference_col]
    drop_cols = [reference_col] if keep_text else [reference_col, "text"]
    return with_arrow_columns(
        joined.select(docs["*"], reference_col),
        input_cols,
        evaluate_batch,
        VERDICT_SCHEMA,
        drop=drop_cols,
    )
