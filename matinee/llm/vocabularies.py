"""Utilities for broadcasting tokenizer files to executors and encoding batches of text."""

import os
import re
from collections.abc import Callable
from functools import lru_cache, partial
from hashlib import sha256
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

MAX_FILE_BYTES = 64 * 2**20
WORDS_PER_CALL = 256
WORD_CACHE_BYTES = 32 * 2**20
# Mixes words, kinds of whitespace and adjacent marks to detect tokenizers that merge across word boundaries.
PROBE_TEXT = "It's a  test,\n\n of the 12 345\tcuts.\n Ünï ́x ΑΣ Σ. \n"

TOKEN_IDS_TYPE = pa.large_list(pa.int32())

Encode = Callable[[pa.Array], pa.Array]


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file on the driver, checking that it is small enough to broadcast."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} has more than {MAX_FILE_BYTES} bytes, too many for a tokenizer file"
        )
    return Path(path).read_bytes()


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, each with its leading whitespace, and the index of each text's first word."""
    texts = texts.cast(pa.large_string())
    text_offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: text_offsets[-1]]
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    spaces = spaces[spaces > text_offsets[0] + 1]
    # No tokenizer treats visible ASCII or two-byte characters from U+00C0 upward as whitespace.
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        spaces[
            ((prev_byte > 0x20) & (prev_byte < 0x7F))
            | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
        ]
    ] = True
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def _encode_whole(tokenizer: tokenizers.Tokenizer, texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ],
        TOKEN_IDS_TYPE,
    )


def _token_bytes(tokenizer: tokenizers.Tokenizer) -> np.ndarray | None:
    """Return each token's byte length for a byte-level tokenizer without a normalizer, otherwise None."""
    if tokenizer.normalizer or not isinstance(
        tokenizer.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    return np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
        np.int64
    )


def _encode_concatenated(
    tokenizer: tokenizers.Tokenizer, token_bytes: np.ndarray | None, words: pa.Array
) -> pa.Array:
    """Encode interior words as one string to avoid a call per word, then split the token ids by word.

    If the token byte lengths sum to the text length, split on those, which costs half as much as requesting offsets.
    """

    def split_by_word(
        ids: np.ndarray, token_ends: np.ndarray, word_lengths: pa.Array
    ) -> pa.Array:
        word_ends = np.searchsorted(
            token_ends, word_lengths.to_numpy().cumsum(), "right"
        )
        return pa.LargeListArray.from_arrays(np.append(0, word_ends), ids)

    text = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), ""
    )[0].as_py()
    if token_bytes is not None:
        ids = np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )
        if token_bytes[ids].sum() == len(text.encode()):
            return split_by_word(
                ids, token_bytes[ids].cumsum(), pc.binary_length(words)
            )
    encoding = tokenizer.encode(text, add_special_tokens=False)
    token_ends = np.fromiter(map(itemgetter(1), encoding.offsets), np.int64)
    return split_by_word(
        np.array(encoding.ids, np.int32), token_ends, pc.utf8_length(words)
    )


class CachingWordEncoder:
    """Encodes each distinct word once and assembles each text's token ids from the results.

    Words are kept across batches in an LRU cache of at most `max_cache_bytes`. Caching never changes
    the token ids, so a task retried on another executor produces the same result.
    """

    def __init__(
        self, tokenizer: tokenizers.Tokenizer, max_cache_bytes: int = WORD_CACHE_BYTES
    ):
        self._tokenizer = tokenizer
        self._token_bytes = _token_bytes(tokenizer)
        self._memory_bytes = max_cache_bytes
        self.known = pa.record_batch(
            {
                "word": pa.array([], pa.large_string()),
                "ids": pa.array([], TOKEN_IDS_TYPE),
            }
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, text_starts = _split_before_whitespace(texts)
        dict_encoded = pc.dictionary_encode(words)
        codes = dict_encoded.indices.to_numpy()
        is_edge = np.zeros(len(words) + 1, bool)
        is_edge[text_starts] = is_edge[text_starts - 1] = True
        is_interior = (
            np.bincount(codes[~is_edge[:-1]], minlength=len(dict_encoded.dictionary))
            > 0
        )
        ids_by_word = self._ids_of(dict_encoded.dictionary, is_interior).take(codes)
        return pa.LargeListArray.from_arrays(
            ids_by_word.offsets.to_numpy()[text_starts], ids_by_word.values
        )

    def _ids_of(self, words: pa.Array, is_interior: np.ndarray) -> pa.Array:
        """Return token ids for distinct words. Only interior words (seen mid-text) can be encoded together."""
        matches = pc.index_in(self.known["word"], words)
        hits = matches.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hits] = False
        edge = np.flatnonzero(is_miss & ~is_interior)
        interior = np.flatnonzero(is_miss & is_interior)
        batches = (
            words.take(interior[i : i + WORDS_PER_CALL])
            for i in range(0, len(interior), WORDS_PER_CALL)
        )
        parts = [
            self.known["ids"].filter(matches.is_valid()),
            _encode_whole(self._tokenizer, words.take(edge)),
        ]
        parts += (
            _encode_concatenated(self._tokenizer, self._token_bytes, batch)
            for batch in batches
        )
        order = np.concatenate([hits, edge, interior])
        ids = pa.concat_arrays(parts)
        self._remember(
            words.take(order), ids, older=self.known.filter(matches.is_null())
        )
        return ids.take(np.argsort(order))

    def _remember(self, words: pa.Array, ids: pa.Array, older: pa.RecordBatch) -> None:
        words = pa.concat_arrays([words, older["word"]])
        ids = pa.concat_arrays([ids, older["ids"]])
        # Each cache entry uses the word's bytes, 4 bytes per token id and two 8-byte offsets.
        entry_sizes = (
            pc.binary_length(words).to_numpy()
            + 4 * pc.list_value_length(ids).to_numpy()
            + 16
        )
        n_retained = np.searchsorted(entry_sizes.cumsum(), self._memory_bytes, "right")
        self.known = pa.record_batch({"word": words, "ids": ids}).slice(0, n_retained)


def _splits_on_whitespace(tokenizer: tokenizers.Tokenizer) -> bool:
    """Check whether the tokenizer already splits before whitespace, so pre-splitting preserves the token ids."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.rstrip or re.search(r"\s", token.content) for token in added_tokens
    ):
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    words, _ = _split_before_whitespace(pa.array([PROBE_TEXT]))
    return pre_tokenize(PROBE_TEXT) == [
        piece for word in words.to_pylist() for piece in pre_tokenize(word)
    ]


@lru_cache(maxsize=1)
def _open_tokenizers(content: bytes) -> Encode:
    """Load a Hugging Face tokenizer. Each Python worker caches the last one so later tasks reuse its word cache."""
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # The post-processor would only add special tokens or shift the offsets used to find word boundaries.
    tokenizer.post_processor = None
    if _splits_on_whitespace(tokenizer):
        return CachingWordEncoder(tokenizer)
    return partial(_encode_whole, tokenizer)


def _open_sentencepiece(content: bytes) -> Encode:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: pa.array(
        processor.encode(texts.to_pylist(), num_threads=1), TOKEN_IDS_TYPE
    )


class TextEncoder:
    """Broadcasts a `tokenizers` (.json) or `sentencepiece` (.model) file once and loads it lazily in tasks.

    Texts are encoded in full, without added special tokens, truncation or padding.
    """

    def __init__(self, spark: SparkSession, path: str):
        content = read_vocabulary(path)
        self.is_sentencepiece = path.endswith(".model")
        library = sentencepiece if self.is_sentencepiece else tokenizers
        self.version = sha256(
            f"{library.__name__} {library.__version__}\n".encode() + content
        ).hexdigest()
        self._file = spark.sparkContext.broadcast(content)
        self._encode: Encode | None = None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. `texts` must not contain nulls."""
        if self._encode is None:
            self._encode = (
                _open_sentencepiece if self.is_sentencepiece else _open_tokenizers
            )(self._file.value)
        return self._encode(texts)
