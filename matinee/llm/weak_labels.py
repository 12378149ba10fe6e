"""Weak supervision: labelling functions and a label model that estimates their accuracy without ground truth."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from operator import eq
from string import ascii_letters, ascii_uppercase
from typing import NamedTuple

import numpy as np

from matinee.llm.signals import compute_signals

BAD, ABSTAIN, GOOD = 0, 1, 2

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    b"the of and to a in is that it for der die und den von zu das mit de la le et les des un que el en y los".split()
)
PROSE_BYTES = (ascii_letters + ".,;:'\"()-?").encode() + bytes(range(0x80, 0x100))
# Ratios are mostly noise for texts with fewer words than this.
SHORT_TEXT_WORDS = 20


class Traits(NamedTuple):
    """Features for the labelling functions. All are ratios except `n_words`, `word_length` and `ends_sentence`."""

    n_words: int
    word_length: float
    symbols: float
    odd_characters: float
    capitals: float
    repeated_words: float
    repeated_lines: float
    distinct_words: float
    commonest_word: float
    doubled_words: float
    function_words: float
    ends_sentence: bool

    @classmethod
    def of(cls, text: bytes) -> "Traits":
        """Extract features from UTF-8 text."""
        words = text.split()
        signals = compute_signals(text, words)
        word_counts = Counter(words)
        n_words = max(1, signals.n_words)
        n_chars = max(1, signals.word_chars)
        return cls(
            n_words=signals.n_words,
            word_length=signals.word_chars / n_words,
            symbols=signals.n_symbols / n_chars,
            odd_characters=len(b"".join(words).translate(None, PROSE_BYTES)) / n_chars,
            capitals=(len(text) - len(text.translate(None, ascii_uppercase.encode())))
            / n_chars,
            repeated_words=signals.n_repeat_words / n_words,
            repeated_lines=signals.n_dup_lines / (text.count(b"\n") + 1),
            distinct_words=len(word_counts) / n_words,
            commonest_word=max(word_counts.values(), default=0) / n_words,
            doubled_words=sum(map(eq, words, words[1:])) / n_words,
            function_words=sum(word_counts.get(word, 0) for word in FUNCTION_WORDS)
            / n_words,
            ends_sentence=text.rstrip().endswith((b".", b"?", b'."')),
        )


def _vote(bad: bool = False, good: bool = False) -> int:
    return BAD if bad else GOOD if good else ABSTAIN


# The labelling functions overlap on purpose: accuracies can only be estimated from overlapping votes.
LABELLERS: dict[str, Callable[[Traits], int]] = {
    "symbols": lambda t: _vote(bad=t.symbols > 0.03),
    "odd_characters": lambda t: _vote(bad=t.odd_characters > 0.08),
    "shouting": lambda t: _vote(bad=t.capitals > 0.4),
    "word_length": lambda t: _vote(bad=not 3 <= t.word_length <= 10),
    "repeated_windows": lambda t: _vote(bad=t.repeated_words > 0.5),
    "repeated_lines": lambda t: _vote(bad=t.repeated_lines > 0.3),
    "doubled_words": lambda t: _vote(bad=t.doubled_words > 0.2),
    "one_word_dominates": lambda t: _vote(
        bad=t.n_words >= SHORT_TEXT_WORDS and t.commonest_word > 0.2
    ),
    "variety": lambda t: _vote(
        bad=t.distinct_words < 0.2,
        good=t.distinct_words > 0.6 and t.odd_characters < 0.05,
    ),
    "function_words": lambda t: _vote(
        bad=t.n_words >= SHORT_TEXT_WORDS and t.function_words < 0.04,
        good=0.08 < t.function_words < 0.5 and t.repeated_words < 0.5,
    ),
    "sentences": lambda t: _vote(
        good=t.ends_sentence and max(t.odd_characters, t.doubled_words) < 0.05
    ),
}


def votes(text: bytes) -> bytes:
    """Return one vote per labelling function."""
    features = Traits.of(text)
    return bytes(labeller(features) for labeller in LABELLERS.values())


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model, which assumes votes are conditionally independent given the true class.

    `chances[is_good, labeller, vote]` is the conditional probability of a vote. Abstaining counts as a vote.
    """

    good_share: float
    chances: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, max_iter: int = 200
    ) -> "LabelModel":
        """Fit distinct vote patterns and their counts by expectation-maximization, initialized by majority vote."""
        one_hot_votes = np.eye(3)[patterns]
        posterior = logistic(2.0 * (patterns.astype(int) - ABSTAIN).sum(axis=1))
        for _ in range(max_iter):
            weights = np.stack([1 - posterior, posterior]) * counts
            totals = np.einsum("cp,plv->clv", weights, one_hot_votes) + 0.5
            model = cls(
                (weights[1].sum() + 1) / (counts.sum() + 2),
                totals / totals.sum(axis=2, keepdims=True),
            )
            posterior, prev_posterior = model.posterior(patterns), posterior
            if np.allclose(posterior, prev_posterior, atol=1e-7):
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each vote pattern."""
        log_likelihood_ratios = np.log(self.chances[1] / self.chances[0])
        prior = np.log(self.good_share / (1 - self.good_share))
        return logistic(
            prior
            + log_likelihood_ratios[
                np.arange(len(log_likelihood_ratios)), patterns
            ].sum(axis=1)
        )

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        joint = (
            self.chances
            * np.array([1 - self.good_share, self.good_share])[:, None, None]
        )
        return (joint[0, :, BAD] + joint[1, :, GOOD]) / joint[:, :, [BAD, GOOD]].sum(
            axis=(0, 2)
        )
