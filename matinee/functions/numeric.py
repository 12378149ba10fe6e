"""Ratios, error metrics, dot products and deterministic random numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    rint,
    sequence,
    shiftrightunsigned,
    sqrt,
    try_divide,
    xxhash64,
)

from matinee.defaults import RMSE_LIMIT


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def density(n_pairs: str, n_users: str, n_movies: str) -> Column:
    """Return the density of the user-movie matrix, whose cell count may overflow a 64-bit integer."""
    return safe_divide(n_pairs, col(n_users).cast("double") * col(n_movies))


def round_score(score: str) -> Column:
    """Return a rounded sort key, so that scores differing only by floating-point summation order tie."""
    return rint(col(score) * 1e9)


def squared_error(prediction: Column) -> Column:
    """Return the squared error of a prediction against the `rating` column."""
    return F.pow(col("rating") - prediction, 2)


def rmse(prediction: Column) -> Column:
    """Aggregate the root mean squared error over rows with a prediction; null if there are none."""
    return sqrt(avg(squared_error(prediction)))


def is_below_error_limit(error: str, limit: float = RMSE_LIMIT) -> Column:
    """Check that the error is strictly below the limit. A null error (unevaluated model) fails the check."""
    return coalesce(col(error) < limit, lit(False))


def dot(left: str, right: str, length: int) -> Column:
    """Return the double-precision dot product of two float vectors of a known length."""
    terms = [f"double(`{left}`[{i}]) * `{right}`[{i}]" for i in range(length)]
    while len(terms) > 1:
        terms = [f"({' + '.join(terms[i:i + 2])})" for i in range(0, len(terms), 2)]
    # Whole-stage code generation would put all terms into one method, too long for the JIT
    # compiler and ten times slower. A higher-order function, here one that returns zero, makes
    # Spark generate this projection separately, split into short methods.
    zero = "aggregate(array(0D), 0D, (total, x) -> total)"
    return expr(f"{zero} + {terms[0] if terms else 'NULL'}")


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random number in (0, 1) that depends only on the seed and the keys.

    Unlike `rand`, it is stable across repartitioning and task retries.
    """
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / float(2**52)


def bucket(n_buckets: int, *keys: Column | str) -> Column:
    """Hash the keys to a uniformly distributed bucket id from 0 to `n_buckets - 1`."""
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: int) -> Column:
    """Explode each row into one row per bucket id from 0 to `n_buckets - 1`."""
    return explode(sequence(lit(0), lit(n_buckets - 1)))
