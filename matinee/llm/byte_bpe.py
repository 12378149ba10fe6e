"""Byte-level BPE tokenisation using tiktoken and a local rank file."""

from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from matinee.llm.batches import text_or_empty, with_arrow_columns
from matinee.llm.vocabularies import read_vocabulary

# Pre-tokenises into contractions, letters, digits, other symbols and whitespace. BPE merges never cross matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters that always end a `SPLIT_PATTERN` match, so the text on either side can be tokenised independently.
SAFE_BOUNDARY = r"\S(?=[ \t\r\n])|[\p{L}\p{N}](?=\p{P})"
WHOLE_TEXT_PATTERN = r"(?s).+"
CHUNK_CHARS = 2**16
# tiktoken's regex engine overflows its stack on runs of about a million characters.
MAX_MATCH_LENGTH = 2**18


def split_at_safe_boundaries(
    text: str, chunk_chars: int = CHUNK_CHARS
) -> Iterator[str]:
    """Split a text into chunks at the first safe boundary after every `chunk_chars` characters."""
    start = 0
    while len(text) - start > chunk_chars and (
        match := regex.search(SAFE_BOUNDARY, text, pos=start + chunk_chars - 1)
    ):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


class ByteBpe:
    """Byte-level BPE tokeniser backed by a rank file with one base64 token and its rank per line.

    The file is broadcast once and parsed by each task.
    """

    def __init__(self, spark: SparkSession, rank_path: str):
        self._file = spark.sparkContext.broadcast(read_vocabulary(rank_path))
        self._by_pattern: dict[str, tiktoken.Encoding] = {}

    def encode(self, docs: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
        """Replace `text` with `token_ids`, matching tiktoken's encoding of the whole text, without a shuffle.

        Null and empty texts produce an empty array. Special token strings are treated as ordinary text.
        Long texts are encoded in chunks, which does not affect the ids. All rows, including duplicates,
        are preserved with their other columns. An existing `token_ids` column is overwritten.
        """

        def encode_batch(texts: pa.Array) -> list:
            chunked_texts = (
                split_at_safe_boundaries(text, chunk_chars)
                for text in texts.to_pylist()
            )
            return [
                [
                    np.concatenate([self._chunk_ids(chunk) for chunk in chunks])
                    for chunks in chunked_texts
                ]
            ]

        return with_arrow_columns(
            docs, [text_or_empty()], encode_batch, "token_ids array<int>", drop=["text"]
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add a `decoded` column with the raw bytes of `token_ids`, which may end mid-character.

        The result is null if the array is null, contains a null, or contains an id missing from the rank file.
        """

        def decode_batch(token_id_lists: pa.Array) -> list:
            return [[self._bytes(ids.values) for ids in token_id_lists]]

        return with_arrow_columns(
            encoded, ["token_ids"], decode_batch, "decoded binary"
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._by_pattern:
            entries = (
                line.split() for line in self._file.value.splitlines() if line.strip()
            )
            ranks = {b64decode(token): int(rank) for token, rank in entries}
            encoding = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            self._by_pattern[pattern] = encoding
        return self._by_pattern[pattern]

    def _chunk_ids(self, chunk: str) -> np.ndarray:
        if len(chunk) <= MAX_MATCH_LENGTH:
            return np.array(
                self._encoding(SPLIT_PATTERN).encode_ordinary(chunk), np.int32
            )
        encode_piece = self._encoding(WHOLE_TEXT_PATTERN).encode_ordinary
        pieces = regex.finditer(SPLIT_PATTERN, chunk)
        return np.fromiter(
            (token for piece in pieces for token in encode_piece(piece[0])), np.int32
        )

    def _bytes(self, ids: pa.Array | None) -> bytes | None:
        if ids is None or ids.null_count:
            return None
        try:
            return self._encoding(SPLIT_PATTERN).decode_bytes(ids.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None
