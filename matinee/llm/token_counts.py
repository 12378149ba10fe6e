"""Token counting with a cache keyed by content digest and tokenizer version.

The cache is a Parquet table partitioned by tokenizer version. It is append-only, and equal digests
always have equal counts, so reruns and interrupted runs cannot corrupt it.
"""

import json
from dataclasses import dataclass
from hashlib import sha256
from posixpath import join

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, xxhash64

from matinee.frames import create_literal_df
from matinee.llm.batches import text_or_empty, with_arrow_columns
from matinee.llm.tables import store
from matinee.llm.vocabularies import TextEncoder, read_vocabulary
from matinee.operators.joins import LookupJoin
from matinee.sizes import broadcast_if_small
from matinee.sources.files import exists

CACHE_SCHEMA = "digest string, n_tokens bigint"
DIGEST_LENGTH = 32
# The two tokenizer normalizer steps that are also applied before hashing.
LOWER_CASE = {"type": "Lowercase"}
COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
SAFE_NORMALISERS = (LOWER_CASE, COLLAPSE_WHITESPACE, {"type": "NFC"})
# UTF-8 lead bytes of the combining marks U+0300 to U+036F, which may compose with only one case of a letter.
COMBINING_LEAD_BYTES = (b"\xcc", b"\xcd")


@dataclass(frozen=True)
class ContentDigest:
    """Hashes texts, first normalizing ASCII case and whitespace if the tokenizer ignores those differences."""

    lowers: bool = False
    squeezes: bool = False
    special_strings: tuple[bytes, ...] = ()

    @classmethod
    def for_tokenizer(cls, path: str) -> "ContentDigest":
        """Create a digest that applies only the normalization the tokenizer config shows to be safe."""
        config = json.loads(read_vocabulary(path)) if path.endswith(".json") else {}
        normalizer = config.get("normalizer") or {}
        steps = normalizer.get("normalizers", [normalizer])
        if any(step not in SAFE_NORMALISERS for step in steps):
            return cls()
        special_tokens = (
            " ".join(token["content"].split()).encode().lower()
            for token in config["added_tokens"]
        )
        return cls(
            LOWER_CASE in steps, COLLAPSE_WHITESPACE in steps, tuple(special_tokens)
        )

    def __call__(self, texts: pa.Array) -> list[str]:
        normalized = map(self._normal, texts.cast(pa.large_binary()).to_pylist())
        return [sha256(content).hexdigest()[:DIGEST_LENGTH] for content in normalized]

    def _normal(self, text: bytes) -> bytes:
        # The brackets prevent leading and trailing whitespace from being stripped.
        normalized = (
            b" ".join((b"[" + text + b"]").split())
            if self.squeezes
            else b"[" + text + b"]"
        )
        lowercased = normalized.lower()
        # Special tokens are matched before normalization, so their exact spelling matters.
        if any(
            marker in lowercased
            for marker in self.special_strings + COMBINING_LEAD_BYTES
        ):
            return b"=" + text
        return lowercased if self.lowers else normalized


def _read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    if not exists(spark, cache_path):
        return create_literal_df(spark, [], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(cache_path)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row, tokenizing only cache misses.

    Texts are deduplicated by digest, and one row per digest is tokenized. Every input row is returned,
    including duplicates and rows with a null id. Null text is treated as empty, long text is not
    truncated, and other columns are ignored. New counts are written to the cache before returning.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(spark, tokenizer_path)
    hasher = ContentDigest.for_tokenizer(tokenizer_path)
    cache_path = join(cache_dir, f"tokenizer={encoder.version}")
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "row_key", xxhash64("doc_id", "text")
    )
    sized = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    hashed = store(
        with_arrow_columns(
            sized,
            ["text"],
            lambda batch: [hasher(batch)],
            "digest string",
            drop=["text"],
        )
    )

    by_digest = hashed.groupBy("digest", "row_key").count().groupBy("digest")
    representatives = by_digest.agg(F.min(struct("count", "row_key")).alias("row"))
    misses = store(
        representatives.join(
            _read_cache(spark, cache_path), "digest", "left_anti"
        ).select("row.*")
    )
    max_rows_per_key = misses.agg(F.max("count")).first()[0]
    if max_rows_per_key:
        uncached = texts.join(
            broadcast_if_small(misses.select("row_key")), "row_key", "left_semi"
        ).select("text")
        new_counts = with_arrow_columns(
            uncached.distinct() if max_rows_per_key > 1 else uncached,
            ["text"],
            lambda batch: [hasher(batch), pc.list_value_length(encoder.encode(batch))],
            CACHE_SCHEMA,
            drop=["text"],
        )
        new_counts.write.mode("append").parquet(cache_path)

    counts = (
        _read_cache(spark, cache_path)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return LookupJoin.salted(hashed, "digest")(hashed, counts).select(
        "doc_id", "n_bytes", "n_tokens"
    )
