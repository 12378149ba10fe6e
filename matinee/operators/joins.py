"""Join a large fact table with arbitrarily skewed keys to a lookup table."""

from collections import defaultdict
from dataclasses import dataclass, field
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from matinee.defaults import SEED
from matinee.frames import repartition_for_aggregation
from matinee.session import get_shuffle_partitions
from matinee.sizes import fits_broadcast

SALT_COLUMN = "_salt"
# Several salts can hash to the same task. Keeping each salt bucket small makes such collisions harmless.
SALTS_PER_TASK_SHARE = 4


def find_hot_keys(
    facts: DataFrame, key: str, n_tasks: int, sample_fraction: float = 0.01
) -> dict:
    """Map each key with more rows than the average task to its size as a multiple of that average.

    The values sum to at most `n_tasks`. Sampling only determines which keys are salted, so it
    does not affect the join result.
    """
    counts = facts.select(key).sample(sample_fraction, SEED).groupBy(key).count()
    skew_factors = counts.select(
        key,
        (col("count") * n_tasks / counts.agg(F.sum("count")).scalar()).alias("shares"),
    )
    return dict(skew_factors.filter(col("shares") > 1).collect())


@dataclass(frozen=True)
class LookupJoin:
    """A single-key join strategy, chosen once and reusable for tables of similar size and skew.

    A lookup table below the broadcast threshold is broadcast. A larger one uses a shuffle join:
    each `hot` key is salted in proportion to its row count, and its lookup row is replicated
    for every salt.
    """

    key: str
    broadcast: bool
    hot: dict = field(default_factory=dict)

    @classmethod
    def choose(cls, facts: DataFrame, lookup: DataFrame, key: str) -> "LookupJoin":
        """Choose a broadcast join if `lookup` is small enough, otherwise salt the hot keys of `facts`."""
        return (
            cls(key, broadcast=True)
            if fits_broadcast(lookup)
            else cls.salted(facts, key)
        )

    @classmethod
    def salted(cls, facts: DataFrame, key: str) -> "LookupJoin":
        """Create a salted shuffle join for a lookup table known to be too large to broadcast."""
        return cls(
            key,
            broadcast=False,
            hot=find_hot_keys(facts, key, get_shuffle_partitions(facts.sparkSession)),
        )

    def __call__(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        fans_out: bool = False,
    ) -> DataFrame:
        """Join `facts` to `lookup`. Set `fans_out` to keep tasks small when each fact row has many matches."""

        def repartition_for_fan_out(df: DataFrame, *salts: Column | str) -> DataFrame:
            return repartition_for_aggregation(df, self.key, *salts) if fans_out else df

        if self.broadcast:
            return repartition_for_fan_out(facts, spark_partition_id()).join(
                F.broadcast(lookup), self.key, how
            )
        if not self.hot:
            return repartition_for_fan_out(facts).join(lookup, self.key, how)
        n_salts = self._n_salts()
        # Salt by partition id: unlike a row hash it can separate duplicate rows, and unlike a random
        # salt it is stable across task retries.
        salted_facts = facts.withColumn(SALT_COLUMN, spark_partition_id() % n_salts)
        salted_lookup = lookup.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), n_salts - 1))
        )
        return (
            repartition_for_fan_out(salted_facts, SALT_COLUMN)
            .join(salted_lookup, [self.key, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def _n_salts(self) -> Column:
        """Return the salt count for each row's key, rounded up to a power of two to limit the checks per row."""
        keys_by_salt_count = defaultdict(list)
        for hot_key, skew_factor in self.hot.items():
            keys_by_salt_count[
                2 ** ceil(log2(skew_factor * SALTS_PER_TASK_SHARE))
            ].append(hot_key)
        return coalesce(
            *(
                when(col(self.key).isin(keys), n)
                for n, keys in keys_by_salt_count.items()
            ),
            lit(1)
        )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `facts` to a lookup table with few rows per key, using an inner, left, semi or anti join.

    Measuring `lookup` evaluates it an extra time, so materialize it first if it is expensive. If it
    is too large to broadcast, the join keys of `facts` are also evaluated again to detect hot keys.
    """
    return LookupJoin.choose(facts, lookup, key)(facts, lookup, how)
