"""Word splitting and hashing utilities. Words are delimited by ASCII whitespace, as in `bytes.split`."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Base of the polynomial n-gram hash: an odd constant with well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert a text column to UTF-8 bytes. Note that `bytes.lower` only affects A-Z."""
    return texts.cast(pa.large_binary()).to_pylist()


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a signed 64-bit hash of each n-gram, or an empty array if there are fewer than `ngram_size` words."""
    if not 0 < ngram_size <= len(word_hashes):
        return np.empty(0, np.int64)
    return np.convolve(
        word_hashes, HASH_MULTIPLIER ** np.arange(ngram_size, dtype=np.uint64), "valid"
    ).view(np.int64)


def sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the offset of the first minimum in each sliding window, doubling the window width on each pass."""
    offsets = np.zeros(len(values), np.min_scalar_type(window_size))
    width = 1
    while step := min(width, window_size - width):
        is_right_smaller = values[step:] < values[:-step]
        offsets = np.maximum(
            offsets[:-step], is_right_smaller * (offsets[step:] + step)
        )
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return offsets


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one [start, end) row for each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def word_spans(text: str) -> np.ndarray:
    """Return the [start, end) offsets of each word, in code points."""
    codes = code_points(text)
    return find_true_runs((codes != 0x20) & ((codes < 0x09) | (codes > 0x0D)))
