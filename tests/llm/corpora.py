"""Small test corpora. All texts, names, numbers and secrets are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
FUNCTION_WORDS = "the of and to a in is that it for".split()

# Edge cases for tokenizers and text splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    "It's  two\t spaces,\r\n\r\n and 12 345 digits.  ",
    " \N{NO-BREAK SPACE} \x1c \x85   x \x0b\x0c y\0z",
    "<|endoftext|> <|ENDOFTEXT|> <|startoftext|>x <|endoftext|>\N{COMBINING LONG SOLIDUS OVERLAY}",
    "ΑΣ ας Σ. İı e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} J\N{COMBINING CARON}",
    "日本語の文章、そして 🎬🎬 emoji \N{REPLACEMENT CHARACTER} é \n é",
]


def words(rng: random.Random, n: int) -> list[str]:
    """Generate `n` random words whose bigrams are unlikely to repeat."""
    return [f"w{rng.randrange(10**7)}" for _ in range(n)]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences that mix function words with random pseudo-words."""
    sentences = []
    while n_words > 0:
        sentence_words = [
            (
                rng.choices(FUNCTION_WORDS, range(10, 0, -1))[0]
                if rng.random() < 0.35
                else "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 9)))
            )
            for _ in range(min(n_words, rng.randint(6, 16)))
        ]
        sentences.append(
            " ".join(sentence_words).capitalize() + "." + rng.choice("   \n")
        )
        n_words -= len(sentence_words)
    return "".join(sentences).strip()


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    """Return a copy of `original` with random word substitutions, insertions and deletions."""
    edited = list(original)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def documents(spark, texts: list[str | None], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), DOCS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to 'mine', to test for name collisions with an operator's own columns."""
    return df.select("*", *(lit("mine").alias(name) for name in names))


def by_id(result: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = result.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
