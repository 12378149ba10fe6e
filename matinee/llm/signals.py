"""Basic text statistics used by the quality rules and heuristic labelling functions."""

from typing import NamedTuple

import numpy as np

from matinee.llm.words import hash_words, hash_ngrams

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5


class QualitySignals(NamedTuple):
    """Counts of words, code points in words, symbols, duplicate non-blank lines and words in repeated n-grams."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


SIGNALS_SCHEMA = ", ".join(f"{name} bigint" for name in QualitySignals._fields)


def _count_repeated_words(words: list[bytes]) -> int:
    ngram_hashes = hash_ngrams(hash_words(words), REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes))
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def compute_signals(text: bytes, words: list[bytes]) -> QualitySignals:
    """Compute quality signals for a UTF-8 `text` that has already been split into `words`."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return QualitySignals(
        n_words=len(words),
        word_chars=len(b"".join(words).decode()),
        n_symbols=len(text) - len(text.translate(None, SYMBOLS.encode())),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
    )
