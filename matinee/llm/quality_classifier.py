"""A quality classifier trained on weak labels.

Labelling functions vote on every text, and a label model fitted to the votes converts them into
probabilistic labels. These train a logistic regression on hashed features. Scoring does not use the
labelling functions, so it also covers texts on which they abstain.
"""

import json
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, udf, xxhash64

from matinee.llm.batches import text_or_empty, with_arrow_columns
from matinee.llm.tables import store
from matinee.llm.weak_labels import LABELLERS, LabelModel, logistic, votes
from matinee.llm.words import hash_words, to_utf8_bytes, hash_ngrams
from matinee.sources.files import read_text, write_text
from matinee.sources.scratch import scratch_scope

N_FEATURES = 2**16
MAX_TRAINING_DOCS = 10_000
TRAINING_TASKS = 8
REG_PARAM = 0.01
# Word shape translation table: uppercase letters map to A, digits to 0, and lowercase letters and non-ASCII bytes to a.
CHAR_SHAPE_TABLE = bytes(
    (
        ord(
            "a"
            if byte > 127 or chr(byte).islower()
            else "A" if chr(byte).isupper() else "0"
        )
        if byte > 127 or chr(byte).isalnum()
        else byte
    )
    for byte in range(256)
)


def hashed_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse (indices, values) for the relative frequencies of words, word shapes and bigram repetitions.

    Indices may repeat. The last two groups are square-root scaled so that a few unusual words still affect the score.
    """
    word_hashes = hash_words(text.lower().split())
    shape_counts = Counter(text.translate(CHAR_SHAPE_TABLE).split())
    _, bigram_counts = np.unique(hash_ngrams(word_hashes, 2), return_counts=True)
    repetitions = np.bincount(np.log2(bigram_counts).astype(int), bigram_counts)
    keys = [
        word_hashes,
        ~hash_words(list(shape_counts)),
        np.arange(len(repetitions), dtype=np.uint64),
    ]
    n_words = max(1, len(word_hashes))
    values = [
        np.full(len(word_hashes), 1 / n_words),
        np.sqrt(np.array([*shape_counts.values(), *repetitions]) / n_words),
    ]
    return (np.concatenate(keys) % N_FEATURES).astype(np.int32), np.concatenate(values)


@dataclass(frozen=True)
class QualityScorer:
    """A fitted linear model and the estimated accuracies of the labelling functions used to train it."""

    weights: np.ndarray
    intercept: float
    accuracies: dict[str, float]

    def score(
        self, docs: DataFrame, threshold: float = 0.5, keep_text: bool = True
    ) -> DataFrame:
        """Add `quality_score`, the probability of high quality, and `kept`, true if it is at least `threshold`.

        Null or blank texts score 0, and long texts are not truncated. Rows are scored independently.
        Existing columns are preserved unless an output column of the same name replaces them.
        """

        def predict_probability(text: bytes) -> float:
            indices, values = hashed_features(text)
            return (
                float(logistic(self.weights[indices] @ values + self.intercept))
                if len(indices)
                else 0.0
            )

        def score_batch(texts: pa.Array) -> list:
            return [[predict_probability(text) for text in to_utf8_bytes(texts)]]

        scored = with_arrow_columns(
            docs,
            [text_or_empty()],
            score_batch,
            "quality_score double",
            [] if keep_text else ["text"],
        )
        return scored.withColumn("kept", col("quality_score") >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scorer to a single JSON file."""
        write_text(
            spark, path, json.dumps(vars(self) | {"weights": self.weights.tolist()})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityScorer":
        """Load a scorer from a JSON file written by `save`."""
        fields = json.loads(read_text(spark, path))
        return cls(**fields | {"weights": np.array(fields["weights"])})


def _vote_matrix(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), len(LABELLERS))


def _build_weighted_examples(sample: DataFrame, label_model: LabelModel) -> DataFrame:
    """Build a positive and a negative example for each text, weighted by the label model's probabilities."""

    def featurise_batch(texts: pa.Array) -> list:
        encoded_texts = to_utf8_bytes(texts)
        indices = []
        values = []
        for raw_indices, raw_values in map(hashed_features, encoded_texts):
            unique_indices, inverse = np.unique(raw_indices, return_inverse=True)
            indices.append(unique_indices)
            values.append(np.bincount(inverse, raw_values))
        return [
            label_model.posterior(
                _vote_matrix([votes(text) for text in encoded_texts])
            ),
            indices,
            values,
        ]

    output_schema = "posterior double, indices array<int>, values array<double>"
    featurised = store(
        with_arrow_columns(
            sample, ["text"], featurise_batch, output_schema, drop=["text"]
        )
    ).coalesce(TRAINING_TASKS)
    to_vector = udf(
        lambda indices, values: SparseVector(N_FEATURES, indices, values), VectorUDT()
    )
    weighted_labels = posexplode(array(1 - col("posterior"), "posterior")).alias(
        "label", "weight"
    )
    return featurised.select(
        to_vector("indices", "values").alias("features"), "posterior"
    ).select("features", weighted_labels)


def fit_scorer(
    docs: DataFrame, max_training_docs: int = MAX_TRAINING_DOCS
) -> QualityScorer:
    """Fit the label model on all texts, and the scorer on a hash-based sample of at most `max_training_docs`.

    Texts are deduplicated and blank ones are skipped. Only the histogram of vote patterns is collected
    to the driver, at most `3 ** len(LABELLERS)` rows. With no training data, the scorer gives every
    non-blank text 0.5.
    """
    texts = docs.filter(col("text").rlike(r"\S")).select(
        xxhash64("text").alias("draw"), "text"
    )
    with scratch_scope(docs.sparkSession):
        doc_votes = with_arrow_columns(
            texts,
            ["text"],
            lambda batch: [list(map(votes, to_utf8_bytes(batch)))],
            "votes binary",
            ["text"],
        )
        doc_votes = store(doc_votes.distinct())
        histogram = doc_votes.groupBy("votes").count().orderBy("votes").collect()
        if not histogram:
            return QualityScorer(np.zeros(N_FEATURES), 0.0, {})
        patterns, counts = zip(*histogram)
        label_model = LabelModel.fit(_vote_matrix(patterns), np.array(counts))

        hash_cutoff = (
            doc_votes.select("draw")
            .orderBy("draw")
            .limit(max_training_docs)
            .agg(F.max("draw"))
            .first()[0]
        )
        sample = texts.filter(col("draw") <= hash_cutoff).distinct()
        estimator = LogisticRegression(
            weightCol="weight", regParam=REG_PARAM, elasticNetParam=0.5, maxIter=25
        )
        model = estimator.fit(_build_weighted_examples(sample, label_model))
    accuracies = dict(zip(LABELLERS, label_model.accuracies().tolist()))
    return QualityScorer(model.coefficients.toArray(), model.intercept, accuracies)
