"""Named queries over a directory of corpus tables. Each applies one operator to a full table with standard settings."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, sha2

from matinee.llm import packing
from matinee.llm.byte_bpe import ByteBpe
from matinee.llm.jaccard import SimilarityConfig, group_near_duplicates
from matinee.llm.passages import remove_repeated_passages
from matinee.llm.pii import replace_personal_data
from matinee.llm.quality_classifier import fit_scorer
from matinee.llm.quality_rules import fit_references, evaluate_quality
from matinee.llm.tables import read_corpus
from matinee.llm.token_counts import count_tokens
from matinee.llm.top_k import quantize, top_k_search
from matinee.llm.vocabularies import vocabulary_path
from matinee.sources.scratch import scratch_folder

TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_TOKENS = 1024
END_ID = 2
TOKEN_LIMIT = 2048
KEY_VARIABLE = "MATINEE_SURROGATE_KEY"
DEMO_SURROGATE_KEY = "a key for trials, known to everybody"

log = logging.getLogger(__name__)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, with vectors quantized to steps of 1/64."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    query_vectors = vectors.filter(col("vec_id") % 20 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k_search(query_vectors, vectors, k=20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""


def get_surrogate_key() -> str:
    """Read the secret that seeds PII surrogates from the environment, falling back to the public demo key."""
    if not os.environ.get(KEY_VARIABLE):
        log.warning(
            "%s is not set, so anybody can test guesses against these surrogates",
            KEY_VARIABLE,
        )
    return os.environ.get(KEY_VARIABLE) or DEMO_SURROGATE_KEY


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and count the replacements by kind."""
    return replace_personal_data(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"),
        get_surrogate_key(),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report the removed spans."""
    return remove_repeated_passages(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 85% Jaccard similarity of four-word shingles."""
    docs = read_corpus(spark, data_dir, "documents")
    return group_near_duplicates(
        docs, SimilarityConfig(shingle_words=4, percent=85)
    ).drop("n_rows")


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 3, 1) + 1)]
    ) AS shingle FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on weak labels from the same corpus."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return fit_scorer(docs).score(docs, keep_text=False)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, distances from its language's reference, and `kept` flag."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs, fit_references(docs), keep_text=False).drop("lang")


# SQL equivalent of the `quality_verdicts` columns up to and including `base_failed`.
BASE_RULES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
        unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS run
    FROM split
), repeated AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS n FROM repeated GROUP BY doc_id) USING (doc_id)
"""


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded bytes."""
    codec = ByteBpe(spark, vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir))
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return codec.decode(codec.encode(docs)).select(
        "doc_id",
        array_size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document chunk a position in a training sequence of `SEQUENCE_TOKENS` tokens."""
    chunks = packing.tokenize_and_chunk(
        docs,
        vocabulary_path(TRAINING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return packing.assign_chunks_to_sequences(chunks.drop("token_ids"), SEQUENCE_TOKENS)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences, returning one row per chunk with its sequence and offset."""
    return packing_layout(read_corpus(spark, data_dir, "documents"), tokenizer_dir)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag those over 2,048 tokens. Pass `cache_dir` to persist the counts."""
    docs = read_corpus(spark, data_dir, "documents")
    cache_dir = cache_dir or scratch_folder(spark, "token-counts")
    counts = count_tokens(
        docs, vocabulary_path(COUNTING_TOKENIZER, tokenizer_dir), cache_dir
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)
