"""Five-stage pipeline that turns raw documents into a packed training sequence layout.

Each stage takes a SparkSession, the previous stage's output documents, and the table directory.
Its output is materialised to the shared directory and read back, so losing an executor requires
recomputing at most part of one stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from matinee.llm.jaccard import drop_near_duplicates
from matinee.llm.passages import remove_repeated_passages
from matinee.llm.pii import replace_personal_data
from matinee.llm.quality_rules import fit_references, evaluate_quality
from matinee.llm.queries import packing_layout, get_surrogate_key
from matinee.llm.tables import read_corpus, materialise_result

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _recompute_n_chars(docs: DataFrame, edit_count_col: str) -> DataFrame:
    n_chars = when(col(edit_count_col) > 0, length("text")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, empty, too short, repetitive, or atypical for its language."""
    docs = docs.select(COLUMNS)
    return evaluate_quality(docs, fit_references(docs)).filter("kept").select(COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest id per cluster.

    Documents are linked at 80% Jaccard similarity of five-word shingles. Texts without words are always kept.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a lower id. No rows are dropped."""
    return _recompute_n_chars(
        remove_repeated_passages(docs.select(COLUMNS)), "n_removed_words"
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped, and null texts stay null."""
    return _recompute_n_chars(
        replace_personal_data(docs.select(COLUMNS), get_surrogate_key()), "n_replaced"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into 1,024-token sequences. A null or empty text contributes only its end token."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("pii", pseudonymise),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`. Extra columns are dropped, and empty input gives empty output."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
