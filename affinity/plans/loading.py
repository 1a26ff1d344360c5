"""Jobs that validate input files, load them into typed tables and upsert them into existing tables.

A load writes a table for the run date, and an upsert writes the next version of its table. Both write
malformed lines and their rejection reasons to a ``quarantine`` folder. With ``strict``, a malformed line
fails the job before anything is written.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import merges
from affinity.operators.catalog import GenreDictionary
from affinity.operators.joins import union_by_name
from affinity.operators.merges import LINE_ORDER
from affinity.operators.ranking import max_row_per_group
from affinity.operators.ratings import (
    PAIR_KEYS,
    RECENCY_ORDER,
    latest_per_pair,
    filter_valid_ratings,
)
from affinity.reporting import show_report
from affinity.runtime import run_concurrently, materialize
from affinity.sources import layouts
from affinity.sources.layouts import Layout, report_rejects, require_no_rejects
from affinity.sources.storage import (
    DEFAULT_RUN_DATE,
    resolve_output_folder,
    publish_table,
)
from affinity.sources.tables import Tables
from affinity.sources.versioned import VersionedTable

VALIDATED_LAYOUTS = (
    layouts.TAB_RATINGS,
    layouts.CSV_RATINGS,
    layouts.PIPE_MOVIES,
    layouts.USERS,
)


class _MergeSpec(NamedTuple):
    """Configuration for merging one type of input file into its target table.

    Input rows are deduplicated by key, keeping the row with the highest ``precedence``. If ``is_rewritten``
    is set, each merge also writes a full snapshot; otherwise only the changed rows are written.
    """

    layout: Layout
    table: str
    keys: list[str]
    precedence: list[str]
    find_changes: Callable[[DataFrame, DataFrame], DataFrame]
    is_rewritten: bool = True


_PROFILES_MERGE = _MergeSpec(
    layouts.USERS, "user_profiles", ["user_id"], LINE_ORDER, merges.profile_changes
)
_CATALOG_MERGE = _MergeSpec(
    layouts.PIPE_MOVIES, "movies", ["movie_id"], LINE_ORDER, merges.catalog_changes
)
_RATINGS_MERGE = _MergeSpec(
    layouts.CSV_RATINGS,
    "current_ratings",
    PAIR_KEYS,
    RECENCY_ORDER,
    merges.rating_changes,
    is_rewritten=False,
)


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input file would fail a strict load, and its first malformed line number."""
    tables = Tables(spark, data_dir)
    validated_lines = union_by_name(
        *(
            tables.lines(layout).withColumns(
                {"source_table": F.lit(layout.table), "reason": layout.reason()}
            )
            for layout in VALIDATED_LAYOUTS
        )
    )
    reason = F.col("reason")
    has_wrong_field_count = reason.isin(layouts.EMPTY_LINE, layouts.WRONG_FIELD_COUNT)
    return validated_lines.groupBy("source_table", "file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(has_wrong_field_count).alias("wrong_field_count"),
        F.count_if(~has_wrong_field_count).alias("bad_value_count"),
        F.min(F.when(reason.isNotNull(), F.col("line_no"))).alias("first_bad_line_no"),
        (F.count(reason) == 0).alias("is_clean"),
    )


def catalog_edition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each incoming catalog edition before it is merged.

    ``catalog_count`` counts distinct (id, title) pairs and ``movie_count`` counts distinct ids. Of those ids,
    ``ambiguous_movies`` have multiple titles and ``new_movies`` are not yet in the movies table.
    """
    tables = Tables(spark, data_dir)
    editions = (
        layout.parse(tables.lines(layout)).withColumn(
            "source_table", F.lit(layout.table)
        )
        for layout in (layouts.PIPE_MOVIES, layouts.CSV_MOVIES)
    )
    existing_movies = tables.read_or_empty("movies").select(
        "movie_id", F.lit(True).alias("known")
    )
    return (
        union_by_name(*editions)
        .groupBy("source_table", "movie_id")
        .agg(F.count("*").alias("lines"), F.count_distinct("title").alias("titles"))
        .join(existing_movies, "movie_id", "left")
        .groupBy("source_table")
        .agg(
            F.sum("lines").alias("good_lines"),
            F.sum("titles").alias("catalog_count"),
            F.count("*").alias("movie_count"),
            F.count_if(F.col("titles") > 1).alias("ambiguous_movies"),
            F.count_if(F.col("known").isNull()).alias("new_movies"),
        )
    )


def load_tab_ratings(
    spark: SparkSession,
    data_dir: str,
    run_date: str = DEFAULT_RUN_DATE,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load headerless, tab-delimited rating files. Duplicate rows are kept."""
    return _load_table(
        Tables(spark, data_dir),
        layouts.TAB_RATINGS,
        "tab_ratings",
        out_dir,
        run_date,
        strict,
    )


def load_csv_ratings(
    spark: SparkSession,
    data_dir: str,
    run_date: str = DEFAULT_RUN_DATE,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load CSV rating files, skipping each file's header. Duplicate rows are kept."""
    return _load_table(
        Tables(spark, data_dir),
        layouts.CSV_RATINGS,
        "csv_ratings",
        out_dir,
        run_date,
        strict,
    )


def load_csv_movies(
    spark: SparkSession,
    data_dir: str,
    run_date: str = DEFAULT_RUN_DATE,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load CSV movie files, preserving commas inside quoted titles."""
    movies = _load_table(
        Tables(spark, data_dir),
        layouts.CSV_MOVIES,
        "csv_movies",
        out_dir,
        run_date,
        strict,
    )
    show_report(
        "Catalogue",
        movies.agg(F.count_distinct("movie_id", "title").alias("distinct_entries")),
    )
    return movies


def load_pipe_movies(
    spark: SparkSession,
    data_dir: str,
    run_date: str = DEFAULT_RUN_DATE,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load pipe-delimited movie files, mapping genre flags to names from the accompanying genre file.

    Flags with no entry in the genre file are counted, and fail a strict load.
    """
    tables = Tables(spark, data_dir)
    movie_lines = tables.lines(layouts.PIPE_MOVIES)
    genre_lines = tables.lines(layouts.GENRES)
    genres = merges.get_last_line_per_key(
        layouts.GENRES.parse(genre_lines), "genre_idx"
    )
    genre_lookup = GenreDictionary.of(genres)
    movies = layouts.PIPE_MOVIES.parse(movie_lines).withColumns(
        {
            "genre_list": genre_lookup.names_set(),
            "unknown_flags": genre_lookup.unnamed_flag_count(),
        }
    )
    rejects = layouts.PIPE_MOVIES.rejects(movie_lines)
    if strict:
        unmapped = movies.filter(F.col("unknown_flags") > 0)
        require_no_rejects(
            union_by_name(
                rejects, unmapped.withColumn("reason", F.lit("unnamed genre flag"))
            )
        )
    outputs = {
        "pipe_movies": movies.select(
            "movie_id", "title", "genre_list", "unknown_flags"
        ),
        "genres": genres.select("genre_idx", "genre"),
        "quarantine/pipe_movies": rejects,
        "quarantine/genres": layouts.GENRES.rejects(genre_lines),
    }
    published = tables.outputs(
        out_dir, run_date, layouts.PIPE_MOVIES, layouts.GENRES
    ).publish_all(outputs)
    report_rejects(layouts.PIPE_MOVIES, published["quarantine/pipe_movies"])
    return published["pipe_movies"]


def load_user_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert pipe-delimited user files into the profiles table, using each user's last valid line."""
    tables = Tables(spark, data_dir)
    return _merge_into_table(
        tables, _PROFILES_MERGE, tables.read_or_empty("user_profiles"), out_dir, strict
    )


def movie_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert a catalog edition, inserting new movies and updating changed titles and genre flags."""
    tables = Tables(spark, data_dir)
    merged = _merge_into_table(
        tables, _CATALOG_MERGE, tables.read_or_empty("movies"), out_dir, strict
    )
    return merged.select("movie_id", "title", "genre_flags", "outcome")


def ratings_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert CSV rating files into the table of current ratings, keyed by user and movie.

    The first run initializes the table from the rating log. After that, each upsert writes only the
    changed ratings.
    """
    tables = Tables(spark, data_dir)
    latest_ratings = latest_per_pair(
        filter_valid_ratings(tables.read_or_empty("ratings"))
    )
    return _merge_into_table(tables, _RATINGS_MERGE, latest_ratings, out_dir, strict)


def _load_table(
    tables: Tables,
    layout: Layout,
    name: str,
    out_dir: str | None,
    run_date: str,
    strict: bool,
) -> DataFrame:
    lines = tables.lines(layout)
    parsed = layout.parse(lines).select(*(field.name for field in layout.fields))
    rejects = layout.rejects(lines)
    if strict:
        require_no_rejects(rejects)
    published = tables.outputs(out_dir, run_date, layout).publish_all(
        {name: parsed, f"quarantine/{name}": rejects}
    )
    report_rejects(layout, published[f"quarantine/{name}"])
    return published[name]


def _merge_into_table(
    tables: Tables,
    spec: _MergeSpec,
    initial: DataFrame,
    out_dir: str | None,
    strict: bool,
) -> DataFrame:
    """Upsert the input as the table's next version and return the table with each row's ``outcome``."""
    lines = tables.lines(spec.layout)
    rejects = spec.layout.rejects(lines)
    if strict:
        require_no_rejects(rejects)
    folder = resolve_output_folder(tables.spark, out_dir) / spec.table
    table = VersionedTable(folder, initial.schema.toDDL(), spec.keys)
    incoming, _ = run_concurrently(
        tables.spark,
        lambda: materialize(
            max_row_per_group(spec.layout.parse(lines), spec.keys, spec.precedence)
        ),
        lambda: table.start_with(initial),
    )
    version = table.next_version()
    changes = table.upsert(
        version, lambda: spec.find_changes(table.read(), incoming), notes=["outcome"]
    )
    report_rejects(
        spec.layout, publish_table(folder / f"quarantine/{version}", lambda: rejects)
    )
    if spec.is_rewritten:
        table.compact()
    outcomes = changes.select(*spec.keys, "outcome")
    return table.read().join(outcomes, spec.keys, "left").fillna({"outcome": "kept"})
