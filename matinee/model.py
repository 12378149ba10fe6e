"""The latent-factor model and its training hyperparameters."""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from matinee.defaults import SEED


@dataclass(frozen=True, order=True)
class AlsParams:
    """Hyperparameters for one ALS fit. Instances sort by increasing model complexity.

    MLlib partitions users into `n_blocks` blocks, one per task, and movies into `n_blocks` / 2 to `n_blocks`.
    The user blocks also determine the random initialization, so their count affects results like the
    seed does. Aim for one to ten million ratings per block.
    None uses the session's `spark.matinee.alsBlocks`; a fitted model records the value used.
    """

    als_rank: int
    reg_param: float
    max_iter: int
    seed: int = SEED
    checkpoint_interval: int = 10
    n_blocks: int | None = field(default=None, compare=False)


# Presets: the defaults for the routine training job, the values tuned on the small dataset, and the
# values for the long run on the large dataset.
DEFAULT_PARAMS = AlsParams(als_rank=10, reg_param=0.01, max_iter=10)
TUNED_PARAMS = AlsParams(als_rank=40, reg_param=0.1, max_iter=10)
LONG_RUN_PARAMS = AlsParams(als_rank=100, reg_param=0.1, max_iter=15)

# Search grid for hyperparameter tuning.
PARAM_GRID = tuple(
    AlsParams(als_rank, reg_param, max_iter)
    for als_rank in (20, 40)
    for reg_param in (0.05, 0.1)
    for max_iter in (10, 15)
)


@dataclass(frozen=True)
class FactorModel:
    """Matrix factorization model with a `features` vector of length `rank` per `user_id` and per `movie_id`.

    The predicted rating is the dot product of the user and movie vectors. Models trained by this
    package also store their `params` and, in `id_mapping`, the 32-bit ids used for fitting.
    """

    user_factors: DataFrame
    movie_factors: DataFrame
    rank: int
    params: AlsParams | None = None
    id_mapping: DataFrame | None = None

    def for_users(self, users: DataFrame) -> "FactorModel":
        """Return a copy of the model with user factors filtered to the ids in `users`."""
        user_ids = users.select("user_id").distinct()
        return replace(
            self, user_factors=self.user_factors.join(user_ids, "user_id", "left_semi")
        )
