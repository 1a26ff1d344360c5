"""Read the input tables of a data directory with fixed schemas."""

from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from affinity.model import Model
from affinity.operators.catalog import GenreDictionary, build_genre_index
from affinity.operators.joins import union_by_name
from affinity.operators.merges import LINE_ORDER, get_last_line_per_key
from affinity.runtime import run_concurrently, create_local_dataframe
from affinity.sources.layouts import (
    CSV_MOVIES,
    CSV_RATINGS,
    GENRES,
    PIPE_MOVIES,
    TAB_RATINGS,
    USERS,
    Layout,
    report_rejects,
    require_no_rejects,
)
from affinity.sources.models import (
    FACTOR_TABLES,
    MODEL_PREFIX,
    load_model,
    publish_model,
)
from affinity.sources.storage import DatedOutputs, Folder
from affinity.sources.text import read_lines

LINES_SCHEMA = "file_name string, line_no long, line string"
SCHEMAS = {
    "ratings": "user_id long, movie_id long, rating double, rated_at long",
    "movies": (
        "movie_id long, title string, release_date string, video_date string, url string, "
        "genre_flags array<string>"
    ),
    "genres": "genre_idx long, genre string",
    "user_profiles": "user_id long, age int, sex string, occupation string, zip_code string",
    "user_factors": "user_id long, features array<double>",
    "movie_factors": "movie_id long, features array<double>",
    "rating_tab_lines": LINES_SCHEMA,
    "rating_csv_lines": LINES_SCHEMA,
    "movie_pipe_lines": LINES_SCHEMA,
    "movie_csv_lines": LINES_SCHEMA,
    "user_lines": LINES_SCHEMA,
    "genre_lines": "line_no long, line string",
}
# Identifies the model in a job's inputs, regardless of where it is loaded from.
MODEL = "model"

# Raw file layouts to fall back on when a table has not been loaded.
_FALLBACK_LAYOUTS = {
    "ratings": (TAB_RATINGS, CSV_RATINGS),
    "movies": (PIPE_MOVIES, CSV_MOVIES),
    "genres": (GENRES, CSV_MOVIES),
    "user_profiles": (USERS,),
}


class AmbiguousInput(ValueError):
    """More than one raw source could serve as the fallback for a table."""


@dataclass(frozen=True)
class Tables:
    """A directory of Parquet tables named ``<table>.parquet``, each a file or a directory of files.

    If ratings, movies, genres or profiles have not been loaded into a table, reads fall back to the
    valid records in the raw files. The model is loaded from ``model_dir`` if set, and otherwise
    from the data directory's ``user_factors`` and ``movie_factors``.
    """

    spark: SparkSession
    data_dir: str
    model_dir: str | None = None

    def stored(self, table: str) -> Folder:
        return self._first_of(f"{table}.parquet")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.stored(table).path)

    def read_or_empty(self, table: str) -> DataFrame:
        try:
            return self.read(table)
        except FileNotFoundError:
            return create_local_dataframe(self.spark, [], SCHEMAS[table])

    def delivery(self, layout: Layout) -> Folder:
        """Locate a layout's raw input: a table, a directory of text files, or a conventionally named file."""
        return self._first_of(*layout.places)

    def lines(self, layout: Layout) -> DataFrame:
        path = self.delivery(layout).path
        return (
            self.read(layout.table)
            if path.endswith(".parquet")
            else read_lines(self.spark, path)
        )

    def delivered(self, *layouts: Layout) -> list[Layout]:
        """Return the ``layouts`` whose raw input exists. Raise ``FileNotFoundError`` if there are none."""
        self._first_of(*(path for layout in layouts for path in layout.places))
        return [layout for layout in layouts if self._existing(*layout.places)]

    def take_in(
        self, outputs: DatedOutputs, strict: bool, *layouts: Layout
    ) -> list[DataFrame]:
        """Return each layout's valid records. Malformed lines are quarantined, or fail the run if ``strict``."""

        def ingest(layout: Layout) -> DataFrame:
            lines = self.lines(layout)
            # Genre files usually contain blank lines, so they are exempt from strict validation.
            if strict and layout is not GENRES:
                require_no_rejects(layout.rejects(lines))
            report_rejects(
                layout,
                outputs.publish(
                    f"quarantine/{layout.table}", lambda: layout.rejects(lines)
                ),
            )
            return layout.parse(lines)

        return run_concurrently(
            self.spark, *(partial(ingest, layout) for layout in layouts)
        )

    @cached_property
    def ratings(self) -> DataFrame:
        layouts = self._stand_ins("ratings")
        return (
            union_by_name(*map(self._parsed, layouts)).drop(*LINE_ORDER)
            if layouts
            else self.read("ratings")
        )

    @cached_property
    def movies(self) -> DataFrame:
        layout = self._sole_stand_in("movies")
        if layout is CSV_MOVIES:
            flags = GenreDictionary.of(self.genres).flags_for("genre_list")
            return self._csv_movies.select(
                "movie_id", "title", flags.alias("genre_flags")
            )
        return (
            get_last_line_per_key(self._parsed(layout), "movie_id")
            if layout
            else self.read("movies")
        )

    @cached_property
    def genres(self) -> DataFrame:
        layout = self._sole_stand_in("genres")
        if layout is CSV_MOVIES:
            return build_genre_index(self._csv_movies, "genre_list")
        return (
            get_last_line_per_key(self._parsed(layout), "genre_idx")
            if layout
            else self.read("genres")
        )

    @cached_property
    def user_profiles(self) -> DataFrame:
        layout = self._sole_stand_in("user_profiles")
        return (
            get_last_line_per_key(self._parsed(layout), "user_id")
            if layout
            else self.read("user_profiles")
        )

    @property
    def user_factors(self) -> DataFrame:
        return self.model.users if self._has_saved_model else self.read("user_factors")

    @property
    def movie_factors(self) -> DataFrame:
        return (
            self.model.movies if self._has_saved_model else self.read("movie_factors")
        )

    @cached_property
    def model(self) -> Model:
        if self._has_saved_model:
            return load_model(self.spark, self.model_dir)
        return Model(self.user_factors, self.movie_factors)

    @property
    def model_source(self) -> str:
        return Folder(self.spark, self.model_dir or self.data_dir).path

    def outputs(
        self, out_dir: str | None, run_date: str, *inputs: str | Layout, **options: Any
    ) -> DatedOutputs:
        """Return the run date's outputs, tagged with ``options`` and the current file signatures of ``inputs``.

        An input is a table name, a raw file layout, or ``MODEL``. If an input file is added, modified or
        removed, a rerun fails instead of returning stale outputs.
        """
        signatures = [
            folder.signature()
            for source in inputs
            for folder in self._folders_of(source)
        ]
        return DatedOutputs(self.spark, out_dir, run_date, inputs=signatures, **options)

    def save_model(self, outputs: DatedOutputs) -> Model:
        """Publish the model under the run date, unless it was loaded from there, and return the saved model."""
        if self.model_source == outputs.folder(MODEL_PREFIX).path:
            return self.model
        return publish_model(
            self.outputs(outputs.parent.path, outputs.run_date, MODEL),
            lambda: self.model,
        )

    @property
    def _has_saved_model(self) -> bool:
        return self.model_source != Folder(self.spark, self.data_dir).path

    @cached_property
    def _csv_movies(self) -> DataFrame:
        return get_last_line_per_key(self._parsed(CSV_MOVIES), "movie_id")

    def _parsed(self, layout: Layout) -> DataFrame:
        lines = self.lines(layout)
        report_rejects(layout, layout.rejects(lines))
        return layout.parse(lines)

    def _stand_ins(self, table: str) -> list[Layout]:
        """Return the available fallback layouts, or an empty list if the Parquet table exists."""
        parquet_name = f"{table}.parquet"
        layouts = _FALLBACK_LAYOUTS[table]
        source = self._first_of(
            parquet_name, *(path for layout in layouts for path in layout.places)
        )
        return [] if source.name == parquet_name else self.delivered(*layouts)

    def _sole_stand_in(self, table: str) -> Layout | None:
        layout, *conflicts = self._stand_ins(table) or [None]
        if conflicts:
            raise AmbiguousInput(
                f"{layout.table} and {conflicts[0].table} both hold {table}; load one as {table}.parquet"
            )
        return layout

    def _folders_of(self, source: str | Layout) -> list[Folder]:
        if isinstance(source, Layout):
            return [self.delivery(source)]
        if source != MODEL:
            return [*map(self.delivery, self._stand_ins(source))] or [
                self.stored(source)
            ]
        if self._has_saved_model:
            return [Folder(self.spark, self.model_dir)]
        return self._existing(*(f"{table}.parquet" for table in FACTOR_TABLES))

    def _existing(self, *names: str) -> list[Folder]:
        return [
            folder
            for name in names
            if (folder := Folder(self.spark, self.data_dir) / name).exists()
        ]

    def _first_of(self, *names: str) -> Folder:
        for name in names:
            if matches := self._existing(name):
                return matches[0]
        raise FileNotFoundError(f"{self.data_dir} has none of {', '.join(names)}")
