"""Tests comparing encoding, decoding and cached token counts with the reference tokenizer libraries."""

import random
from base64 import b64decode
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from matinee.llm import queries
from matinee.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, split_at_safe_boundaries
from matinee.llm.token_counts import count_tokens
from matinee.llm.vocabularies import TextEncoder, CachingWordEncoder, vocabulary_path
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import as_tuples, assert_same_rows, make_df

EDGE_CASE_TEXT = st.text(" \n\t\r\x1c\x85\xa0 'sltrevmdA1٣.,!é́Σ語🎬", max_size=40)


@pytest.fixture(scope="module")
def library():
    lines = Path(vocabulary_path(queries.MULTILINGUAL_RANKS)).read_bytes().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(spark):
    return ByteBpe(spark, vocabulary_path(queries.MULTILINGUAL_RANKS))


def load_reference_encoder(path: str):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=500, deadline=None, database=None)
@given(text=EDGE_CASE_TEXT)
def test_splitting_at_safe_boundaries_preserves_token_ids(library, text):
    chunks = list(split_at_safe_boundaries(text, 1))
    assert "".join(chunks) == text
    assert [
        token for chunk in chunks for token in library.encode_ordinary(chunk)
    ] == library.encode_ordinary(text)


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(1), 30_000),
        "ab1\x1c" * 70_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "token_ids", "DECODED", "odd.name"
    )
    rows = by_id(codec.decode(codec.encode(docs, chunk_chars=50)))
    for doc_id, text in enumerate(texts):
        expected = {
            "token_ids": library.encode_ordinary(text or ""),
            "decoded": (text or "").encode(),
        }
        assert rows[doc_id] == {"doc_id": doc_id, "odd.name": "mine"} | expected


def test_whitespace_run_too_long_for_tiktoken_round_trips(spark, codec):
    text = "\n" * 1_100_000 + "x"
    assert (
        by_id(codec.decode(codec.encode(documents(spark, [text]))))[0]["decoded"]
        == text.encode()
    )


def test_decode_returns_raw_bytes_or_null(spark, codec, library):
    lead_byte_id = library.encode_single_token(b"\xc3")
    df = make_df(
        spark,
        [([lead_byte_id],), (None,), ([1, None],), ([10**6],), ([-1],), ([],)],
        "token_ids array<int>",
    )
    assert [row[1] for row in as_tuples(codec.decode(df))] == [
        b"\xc3",
        None,
        None,
        None,
        None,
        b"",
    ]
    assert as_tuples(codec.decode(codec.encode(documents(spark, [])))) == []


def test_bpe_round_trip_query_matches_tiktoken(spark, medium_dir, corpus_sql, library):
    expected = []
    for doc_id, text in corpus_sql("SELECT doc_id, text FROM documents"):
        ids = library.encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    sha256(s.encode()).hexdigest()
                    for s in (",".join(map(str, ids)), text)
                ),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, medium_dir), expected)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_preserves_token_ids(spark, name):
    encoder = TextEncoder(spark, vocabulary_path(name))
    reference = load_reference_encoder(vocabulary_path(name))

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(EDGE_CASE_TEXT | st.sampled_from(EDGE_CASE_TEXTS[1:]), max_size=6))
    def assert_matches_reference(texts):
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == [
            reference(text) for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("memory_bytes", [0, 3000, 10**6])
def test_word_cache_respects_size_limit_and_preserves_token_ids(memory_bytes):
    path = vocabulary_path(queries.TRAINING_TOKENIZER)
    rng = random.Random(4)
    encoder = CachingWordEncoder(Tokenizer.from_file(path), memory_bytes)
    reference = load_reference_encoder(path)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "x" * 5000,
        *(generate_prose(rng, 200) for _ in range(10)),
    ]
    for _ in range(20):
        batch = rng.sample(texts, 5)
        assert encoder(pa.array(batch)).to_pylist() == [
            reference(text) for text in batch
        ]
        assert encoder.known.nbytes <= memory_bytes


def test_cached_word_is_not_reencoded():
    path = vocabulary_path(queries.TRAINING_TOKENIZER)
    encoder = CachingWordEncoder(Tokenizer.from_file(path))
    encoder(pa.array(["one"]))
    # A sentinel ID that no tokenizer would produce proves the result comes from the cache.
    encoder.known = encoder.known.set_column(
        1, "ids", pa.array([[-5]], encoder.known["ids"].type)
    )
    assert encoder(pa.array(["one two"])).to_pylist() == [
        [-5, *load_reference_encoder(path)(" two")]
    ]


def test_context_dependent_tokenizer_encodes_whole_texts(spark, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(path := str(tmp_path / "stripping.json"))
    assert TextEncoder(spark, path).encode(pa.array([" a b c "])).to_pylist() == [
        load_reference_encoder(path)("a b c")
    ]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_for_edge_cases(spark, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *(text.lower() for text in EDGE_CASE_TEXTS[1:]),
        "long " * 50_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id"), (1, "same id")] + [
        (77, "a repeated row")
    ] * 20
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "digest", "n_tokens"
    ).repartition(3)
    reference = load_reference_encoder(vocabulary_path(name))
    expected = [
        (doc_id, len((text or "").encode()), len(reference(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(count_tokens(docs, vocabulary_path(name), str(tmp_path)), expected)
    digests = pq.read_table(tmp_path)["digest"]
    assert len(digests) == len(digests.unique())


def test_encodes_only_distinct_cache_misses_and_reuses_hits(spark, tmp_path):
    def get_counts(
        texts: list[str], name: str = queries.COUNTING_TOKENIZER
    ) -> list[int]:
        rows = by_id(
            count_tokens(documents(spark, texts), vocabulary_path(name), str(tmp_path))
        )
        return [rows[doc_id]["n_tokens"] for doc_id in range(len(texts))]

    assert get_counts([]) == []
    assert get_counts(["one two", "One \n TWO", "one two"]) == [2, 2, 2]
    (cache_dir,) = tmp_path.iterdir()
    cached = pq.read_table(cache_dir)
    assert len(cached) == 1
    # A sentinel count that no tokenizer would produce proves the result comes from the cache.
    pq.write_table(
        cached.set_column(1, "n_tokens", pa.array([-5])), cache_dir / "planted.parquet"
    )
    assert (
        get_counts(["ONE two", "three"]) == [-5, 1]
        and len(pq.read_table(cache_dir)) == 3
    )
    assert (
        get_counts(["one two"], queries.TRAINING_TOKENIZER) == [2]
        and len(list(tmp_path.iterdir())) == 2
    )


def test_token_count_query_matches_reference(spark, medium_dir, corpus_sql):
    reference = load_reference_encoder(vocabulary_path(queries.COUNTING_TOKENIZER))
    texts = corpus_sql("SELECT doc_id, text FROM documents")
    expected = [
        (doc_id, len(text.encode()), n := len(reference(text)), n > 2048)
        for doc_id, text in texts
    ]
    assert_same_rows(queries.document_token_counts(spark, medium_dir), expected)
