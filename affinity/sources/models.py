"""Save and load models, using one self-contained folder per run date."""

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from affinity.model import Model
from affinity.runtime import run_concurrently
from affinity.sources.storage import DatedOutputs, Folder, IncompleteOutput

MODEL_PREFIX = "ALSmodel"
CURRENT_PREFIX = "currentModel"
FACTOR_TABLES = ("user_factors", "movie_factors")

# User and movie factor paths used by Spark's built-in model writers: RDD API first, then DataFrame API.
SPARK_MODEL_FACTOR_PATHS = [
    ("data/user", "data/product"),
    ("userFactors", "itemFactors"),
]


def publish_model(outputs: DatedOutputs, build_model: Callable[[], Model]) -> Model:
    """Save a model to ``ALSmodel_<run_date>`` and return the reloaded model.

    The write is idempotent: if a model already exists for the run date, ``build_model`` is not called.
    """
    folder = outputs.folder(MODEL_PREFIX)

    def write(staging_folder: Folder) -> dict[str, Any]:
        model = build_model()
        tables = dict(zip(FACTOR_TABLES, (model.users, model.movies)))
        write_actions = (
            partial(table.write.parquet, f"{staging_folder}/{name}.parquet")
            for name, table in tables.items()
        )
        rank, *_ = run_concurrently(folder.spark, lambda: model.rank, *write_actions)
        schemas = {name: table.schema.toDDL() for name, table in tables.items()}
        return {"model": {**model.details, "rank": rank}, "schemas": schemas}

    folder.publish(write, outputs.recipe)
    return load_model(folder.spark, folder.path)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model saved by ``publish_model`` or by either of Spark's built-in ALS model classes."""
    folder = Folder(spark, path)
    try:
        if (folder / "metadata").exists():
            return _load_spark_model(folder)
        metadata = folder.details()
    except IncompleteOutput as exc:
        raise IncompleteOutput(f"cannot load the model: {exc}") from None
    users, movies = (
        spark.read.schema(metadata["schemas"][name]).parquet(f"{folder}/{name}.parquet")
        for name in FACTOR_TABLES
    )
    return Model(users, movies, metadata["model"])


def record_current_model(outputs: DatedOutputs, model_dir: str) -> None:
    """Record in ``currentModel_<run_date>`` which model is active from that date onward."""

    def write(staging_folder: Folder) -> dict[str, Any]:
        staging_folder.create()
        return {"model_dir": model_dir}

    outputs.folder(CURRENT_PREFIX).publish(write, outputs.recipe)


def current_model_dir(parent: Folder, before: str | None = None) -> str | None:
    """Return the active model's path from the latest record, optionally ``before`` a run date, or None."""
    names = [
        name for name in parent.child_names() if name.startswith(f"{CURRENT_PREFIX}_")
    ]
    candidates = [
        name for name in names if before is None or name < f"{CURRENT_PREFIX}_{before}"
    ]
    return (parent / candidates[-1]).details()["model_dir"] if candidates else None


def _load_spark_model(folder: Folder) -> Model:
    reader = folder.spark.read
    for factor_paths in SPARK_MODEL_FACTOR_PATHS:
        if all((folder / f"{path}/_SUCCESS").exists() for path in factor_paths):
            users, movies = (
                reader.parquet(f"{folder}/{path}").select(
                    F.col("id").cast("long").alias(key),
                    F.col("features").cast("array<double>"),
                )
                for path, key in zip(factor_paths, ("user_id", "movie_id"))
            )
            metadata = reader.schema("rank int").json(f"{folder}/metadata").first()
            return Model(users, movies, {"rank": metadata.rank})
    raise IncompleteOutput(f"{folder} is incomplete: user or movie vectors are missing")
