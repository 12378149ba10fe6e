"""Model persistence, versioning and promotion.

A model folder contains `user_factors.parquet` and `movie_factors.parquet`, keyed by the original
64-bit ids. Models saved by this module also include `model.json` and `id_mapping.parquet`. Models
saved by MLlib's `ALSModel` can be loaded too.
"""

from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial
from posixpath import basename, join
from uuid import uuid4

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import array_size, col

from matinee.model import AlsParams, FactorModel
from matinee.session import run_concurrently
from matinee.sources.exports import read_json, write_json
from matinee.sources.files import (
    MissingInputError,
    exists,
    glob_paths,
    require_paths,
    write_text,
)
from matinee.sources.tables import read_table, read_tables, write_table

METADATA_FILE = "model.json"


def save_model(model: FactorModel, folder: str, overwrite: bool = True) -> FactorModel:
    """Save a model and return it reloaded from storage."""
    spark = model.user_factors.sparkSession
    if not overwrite and exists(spark, folder):
        raise FileExistsError(f"a model already exists in {folder}")
    tables = {"user_factors": model.user_factors, "movie_factors": model.movie_factors}
    if model.id_mapping is not None:
        tables["id_mapping"] = model.id_mapping

    # Mark the model incomplete while writing, as the folder may mix new user factors with stale movie factors.
    write_json(spark, join(folder, METADATA_FILE), {"complete": False})
    run_concurrently(
        spark, *(partial(write_table, df, folder, name) for name, df in tables.items())
    )
    params = model.params and asdict(model.params)
    metadata = {
        "complete": True,
        "rank": model.rank,
        "params": params,
        "tables": list(tables),
    }
    write_json(spark, join(folder, METADATA_FILE), metadata)
    return load_model(spark, folder)


def _load_mllib_model(spark: SparkSession, folder: str) -> FactorModel:
    require_paths(spark, join(folder, "userFactors"), join(folder, "itemFactors"))
    als_model = ALSModel.load(folder)
    user_factors = als_model.userFactors.select(
        col("id").cast("bigint").alias("user_id"), "features"
    )
    movie_factors = als_model.itemFactors.select(
        col("id").cast("bigint").alias("movie_id"), "features"
    )
    return FactorModel(user_factors, movie_factors, als_model.rank)


def load_model(spark: SparkSession, folder: str) -> FactorModel:
    """Load a saved model, raising `MissingInputError` if it is missing or incomplete."""
    if not exists(spark, join(folder, METADATA_FILE)) and glob_paths(
        spark, folder, "metadata/part-*"
    ):
        return _load_mllib_model(spark, folder)
    user_factors, movie_factors = read_tables(
        spark, folder, "user_factors", "movie_factors"
    )
    if not exists(spark, join(folder, METADATA_FILE)):
        rank_row = movie_factors.select(array_size("features").alias("rank")).first()
        return FactorModel(
            user_factors, movie_factors, rank_row.rank if rank_row else 0
        )

    metadata = read_json(spark, join(folder, METADATA_FILE))
    if not metadata["complete"]:
        raise MissingInputError(
            f"missing input: the model in {folder} was not saved to the end"
        )
    params = metadata["params"] and AlsParams(**metadata["params"])
    id_mapping = (
        read_table(spark, folder, "id_mapping")
        if "id_mapping" in metadata["tables"]
        else None
    )
    return FactorModel(
        user_factors, movie_factors, metadata["rank"], params, id_mapping
    )


@dataclass(frozen=True)
class ModelVersions:
    """A file-based model registry with a model folder and a report folder for each version.

    Promotion creates a single empty, numbered marker file named after the version, so it is atomic
    and earlier promotions remain as an audit trail.
    """

    spark: SparkSession
    root: str

    def model_folder(self, version: str) -> str:
        """Return the model folder for a version."""
        return join(self.root, "models", version)

    def report_folder(self, version: str) -> str:
        """Return the report folder for the run that produced a version."""
        return join(self.root, "runs", version)

    def add(self, model: FactorModel) -> str:
        """Save a model as a new timestamped version and return the version name."""
        version = f"als_{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid4().hex[:6]}"
        save_model(model, self.model_folder(version), overwrite=False)
        return version

    def load(self, version: str) -> FactorModel:
        """Load the given model version."""
        return load_model(self.spark, self.model_folder(version))

    def promote(self, version: str) -> None:
        """Verify that a version was fully saved and make it the current version."""
        self.load(version)
        write_text(
            self.spark,
            join(self.root, "promotions", f"{len(self._promotions()):06d}-{version}"),
            "",
        )

    def current(self) -> str | None:
        """Return the most recently promoted version, if any."""
        promotions = self._promotions()
        return basename(promotions[-1]).partition("-")[2] if promotions else None

    def _promotions(self) -> list[str]:
        return glob_paths(self.spark, self.root, "promotions/[0-9]*")


def load_current_model(spark: SparkSession, folder: str) -> FactorModel:
    """Load the most recently promoted version under `folder`, falling back to the model in `folder` itself."""
    versions = ModelVersions(spark, folder)
    current_version = versions.current()
    return (
        versions.load(current_version) if current_version else load_model(spark, folder)
    )
