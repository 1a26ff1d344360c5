"""A matrix factorisation model stored as DataFrames of user and movie factors."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.limits import ROW_OVERHEAD_BYTES
from affinity.runtime import run_concurrently


@dataclass(frozen=True)
class Model:
    """A model that predicts a rating as the dot product of user and movie ``features``.

    ``users`` is keyed by ``user_id`` and ``movies`` by ``movie_id``. ``details`` holds the metadata
    saved with the model, such as its rank and training parameters.
    """

    users: DataFrame
    movies: DataFrame
    details: Mapping[str, Any] = field(default_factory=dict)

    def table(self, key: str) -> DataFrame:
        """Return the factor table for ``key``, either 'user_id' or 'movie_id'."""
        return {"user_id": self.users, "movie_id": self.movies}[key]

    def by_id(self, key: str) -> DataFrame:
        """Return the factor table for ``key`` as ``id`` and ``features`` columns."""
        return self.table(key).select(F.col(key).alias("id"), "features")

    @cached_property
    def rank(self) -> int:
        """Number of latent factors; 0 if the model has no vectors and no recorded rank."""
        if "rank" in self.details:
            return self.details["rank"]
        return _vector_length(self.movies) or _vector_length(self.users)

    @cached_property
    def user_bytes(self) -> int:
        """Estimated in-memory size of the user factors in bytes, including row overhead."""
        rank, n_users = run_concurrently(
            self.users.sparkSession, lambda: self.rank, self.users.count
        )
        return n_users * (8 * rank + ROW_OVERHEAD_BYTES)

    def vectors(self) -> DataFrame:
        """Return the union of both factor tables, keyed by ``side`` ('user' or 'movie') and ``id``."""
        users, movies = (
            table.select(F.lit(side).alias("side"), "*").withColumnRenamed(
                f"{side}_id", "id"
            )
            for side, table in (("user", self.users), ("movie", self.movies))
        )
        return users.unionByName(movies)


def _vector_length(vectors: DataFrame) -> int:
    """Return the length of the ``features`` vectors, or 0 if the DataFrame is empty."""
    first_row = vectors.select(F.size("features")).first()
    return first_row[0] if first_row else 0
