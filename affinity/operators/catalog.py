"""Movie title and genre lookups."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from affinity import limits
from affinity.functions.vectors import literal
from affinity.operators.joins import lookup_join
from affinity.runtime import create_local_dataframe

FLAG_SET, FLAG_UNSET = "1", "0"
_MAX_ARRAY_OFFSET = 2**31 - 1


def with_titles(df: DataFrame, movies: DataFrame, how: str = "left") -> DataFrame:
    """Add ``title`` by joining on ``movie_id``, independent of row order in the catalogue."""
    return lookup_join(df, movies.select("movie_id", "title"), "movie_id", how)


def build_genre_index(movies: DataFrame, genres_col: str) -> DataFrame:
    """Build a ``genre_idx`` to ``genre`` lookup table from an array column of genre names, sorted by name."""
    genres = _collect_genres(movies.select(F.explode(genres_col)).distinct())
    rows = [
        {"genre_idx": offset, "genre": name} for offset, (name,) in enumerate(genres)
    ]
    return create_local_dataframe(
        movies.sparkSession, rows, "genre_idx long, genre string"
    )


def _collect_genres(genres: DataFrame) -> list[Row]:
    max_genres = limits.GENRES.of(genres.sparkSession)
    rows = genres.take(max_genres + 1)
    if len(rows) > max_genres:
        raise ValueError(
            f"there are more than {max_genres} genres; raise {limits.GENRES.setting} if that is right"
        )
    return sorted(rows)


@dataclass(frozen=True)
class GenreDictionary:
    """Mapping from ``genre_flags`` offsets to genre names, in offset order.

    Every catalogue row has a flag per genre, so the dictionary is no larger than a single row.
    It is therefore inlined as literals, and decoding flags requires no join or shuffle.
    """

    offsets: list[int]
    names: list[str]

    @classmethod
    def of(cls, genres: DataFrame) -> "GenreDictionary":
        entries = _collect_genres(genres.select("genre_idx", "genre"))
        return cls([offset for offset, _ in entries], [name for _, name in entries])

    def offsets_set(self) -> Column:
        """Return the ``genre_idx`` of each of a movie's genres, in ascending order."""

        def is_set(offset: Column) -> Column:
            position = F.least(offset, F.lit(_MAX_ARRAY_OFFSET)).cast("int")
            return F.get("genre_flags", position) == FLAG_SET

        return F.filter(self.all_offsets(), is_set)

    def names_set(self) -> Column:
        """Return a movie's genre names, in offset order."""
        return F.transform(self.offsets_set(), lambda offset: self.name_of(offset))

    def flags_for(self, genres_col: str) -> Column:
        """Multi-hot encode an array column of genre names as ``genre_flags``."""

        def to_flag(name: Column) -> Column:
            return F.when(F.array_contains(genres_col, name), FLAG_SET).otherwise(
                FLAG_UNSET
            )

        offsets = F.sequence(F.lit(0), F.lit(max(self.offsets, default=0)))
        return F.transform(offsets, lambda offset: to_flag(self.name_of(offset)))

    def unnamed_flag_count(self) -> Column:
        """Count a movie's flags that are set at offsets missing from the dictionary."""
        flags_set = F.filter(
            F.coalesce("genre_flags", F.array()), lambda flag: flag == FLAG_SET
        )
        return F.size(flags_set) - F.size(self.offsets_set())

    def all_offsets(self) -> Column:
        return literal(self.offsets, "array<long>")

    def name_of(self, offset: Column) -> Column:
        names_by_offset = F.map_from_arrays(
            self.all_offsets(), literal(self.names, "array<string>")
        )
        return names_by_offset[offset]

    def with_name(self, df: DataFrame) -> DataFrame:
        """Add a ``genre`` column with the name for each row's ``genre_idx``."""
        return df.withColumn("genre", self.name_of(F.col("genre_idx")))

    def by_movie(self, movies: DataFrame) -> DataFrame:
        """Return ``movie_id`` and its ``genre_idxs`` array, which is empty for a movie without genres."""
        return movies.select("movie_id", self.offsets_set().alias("genre_idxs"))
