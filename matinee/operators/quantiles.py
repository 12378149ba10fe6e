"""Compute quantiles of a 64-bit column from histograms, without a sort or a sketch that grows with the data.

Each pass counts rows in a bounded number of buckets and narrows the search to the bucket that
contains the target rank. Timestamps take two or three passes over the column.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    shiftleft,
    shiftright,
    signum,
    when,
)

# The value range is unknown on the first pass, so it uses log-scale buckets: 4,096 per factor of e,
# and fewer than 360,000 over all 64-bit values. Later passes split one bucket into at most 2^16.
CELLS_PER_E_FOLD = 4096
CELL_BITS = 16


@dataclass(frozen=True)
class _Search:
    """Search state for the `rank`-th smallest of the `n_rows` values between `low` and `high`."""

    low: int
    high: int
    n_rows: int
    rank: int

    def answer(self, slack: float) -> int | None:
        """Return `low` or `high` if its rank is within `slack` of the target rank, otherwise None."""
        if self.low == self.high or self.rank - 1 <= min(
            slack, self.n_rows - self.rank
        ):
            return self.low
        return self.high if self.n_rows - self.rank <= slack else None

    def covers(self, value: Column) -> Column:
        """Return whether `value` is within the search range."""
        return value.between(self.low, self.high)

    def cell(self, value: Column) -> Column:
        """Return the next pass's bucket for an in-range value, identified by its lower bound."""
        if self.n_rows <= 2**CELL_BITS:
            return value
        shift_bits = max(0, (self.high - self.low).bit_length() - CELL_BITS)
        return greatest(
            shiftleft(shiftright(value, shift_bits), shift_bits), lit(self.low)
        )

    def narrowed(self, buckets: list[Row]) -> "_Search":
        """Return a search narrowed to the bucket that contains the target rank."""
        rank = self.rank
        for bucket in buckets:
            if self.low <= bucket.low <= self.high:
                if rank <= bucket.n_rows:
                    return _Search(bucket.low, bucket.high, bucket.n_rows, rank)
                rank -= bucket.n_rows
        raise RuntimeError("the table changed while its quantiles were computed")


def _count_by_bucket(values: DataFrame, bucket_id: Column) -> list[Row]:
    aggregates = (
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("n_rows"),
    )
    return sorted(
        values.groupBy(bucket_id.alias("cell")).agg(*aggregates).drop("cell").collect()
    )


def quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], rank_error: float = 0.0
) -> list[int | None]:
    """Return the ceil(q * n)-th smallest of the n non-null values for each probability q, or None if n is 0.

    A non-zero `rank_error` saves passes by allowing the rank to be off by up to `rank_error * n`.
    In either case, the result is independent of partitioning.
    """
    if not all(0 < q <= 1 for q in probabilities):
        raise ValueError(
            f"shares must lie above 0 and at most at 1, got {probabilities}"
        )
    value = col("value")
    values = df.select(col(column).alias("value")).filter(value.isNotNull())
    buckets = _count_by_bucket(
        values,
        signum(value) * floor(log1p(F.abs(value.cast("double"))) * CELLS_PER_E_FOLD),
    )
    if not buckets:
        return [None] * len(probabilities)

    n_rows = sum(bucket.n_rows for bucket in buckets)
    rank_tolerance = rank_error * n_rows
    ranks = (ceil(Fraction(str(q)) * n_rows) for q in probabilities)
    searches = [
        _Search(buckets[0].low, buckets[-1].high, n_rows, rank).narrowed(buckets)
        for rank in ranks
    ]
    # Search ranges are either identical or disjoint, so all searches can share one pass.
    while pending := [
        search for search in searches if search.answer(rank_tolerance) is None
    ]:
        in_range = reduce(or_, (search.covers(value) for search in pending))
        bucket_id = coalesce(
            *(when(search.covers(value), search.cell(value)) for search in pending)
        )
        buckets = _count_by_bucket(values.filter(in_range), bucket_id)
        searches = [
            search.narrowed(buckets) if search in pending else search
            for search in searches
        ]
    return [search.answer(rank_tolerance) for search in searches]
