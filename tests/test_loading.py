"""Tests for raw file ingestion. All input lines, valid and malformed, are synthetic test data."""

import gzip

import pytest
from affinity.plans import loading
from affinity.plans.friends import friend_suggestions
from affinity.plans.genre_stats import top_movies_per_genre
from affinity.sources import layouts
from affinity.sources.layouts import MalformedInput
from affinity.sources.storage import ConflictingOutput
from affinity.sources.tables import AmbiguousInput, Tables
from affinity.sources.text import read_lines
from tests import datasets
from tests.support import assert_same_rows, spark_settings

LOADS = {
    "tab_ratings": (loading.load_tab_ratings, layouts.TAB_RATINGS),
    "csv_ratings": (loading.load_csv_ratings, layouts.CSV_RATINGS),
    "pipe_movies": (loading.load_pipe_movies, layouts.PIPE_MOVIES),
    "csv_movies": (loading.load_csv_movies, layouts.CSV_MOVIES),
}
MERGES = [
    loading.load_user_profiles,
    loading.movie_catalog_upsert,
    loading.ratings_upsert,
]


@pytest.fixture(scope="module")
def text_dir(tmp_path_factory):
    """Write the edge-case tables' lines as text files, with one directory per layout plus ``u.genre``."""
    data_dir = tmp_path_factory.mktemp("text")
    tables = datasets.make_edge_case_tables()
    for _, layout in LOADS.values():
        (data_dir / layout.table).mkdir()
        for name, _, line in tables[layout.table]:
            with open(
                data_dir / layout.table / name.encode().hex(), "a", encoding="utf-8"
            ) as file:
                print(line, file=file)
    (data_dir / "u.genre").write_text(
        "".join(f"{line}\r\n" for _, line in tables["genre_lines"])
    )
    return str(data_dir)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {line_no}" * (line_no % 4) for line_no in range(1, 2001)]
    content = "\n".join(lines).encode() + b"\n"
    (tmp_path / "long.txt").write_bytes(content)
    (tmp_path / "packed.gz").write_bytes(gzip.compress(content))
    (tmp_path / "old.txt").write_bytes("Misérables\n".encode("latin-1") + "海".encode())
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        rows = read_lines(spark, str(tmp_path)).collect()
    expected = datasets.to_numbered_lines(
        **{"long.txt": lines, "packed.gz": lines, "old.txt": ["Misérables", "海"]}
    )
    assert sorted(rows) == sorted(expected)


@pytest.mark.parametrize(
    ("layout", "reasons"),
    [
        (
            layouts.TAB_RATINGS,
            {
                "": "empty line",
                "1\t2\t3": "wrong field count",
                "1\t2\tn/a\t4": "bad rating",
            },
        ),
        (
            layouts.CSV_MOVIES,
            {
                '1,"Open,x': "broken quoting",
                "1,a,b,c": "wrong field count",
                "1,a,b": None,
            },
        ),
        (
            layouts.USERS,
            {"x|1|M|a|1": "bad user_id", "1|2.5|M|a|1": "bad age", "1|2|||": None},
        ),
    ],
    ids=["ratings", "movies", "users"],
)
def test_malformed_lines_have_a_rejection_reason(spark, layout, reasons):
    lines_df = spark.createDataFrame(
        [(2, line) for line in reasons], "line_no long, line string"
    )
    assert dict(lines_df.select("line", layout.reason()).collect()) == reasons


@pytest.mark.parametrize("job", [*(job for job, _ in LOADS.values()), *MERGES])
def test_strict_load_fails_before_writing_output(spark, odd_dir, tmp_path, job):
    with pytest.raises(MalformedInput, match=r"line \w+:[0-9]+: "):
        job(spark, odd_dir, out_dir=str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_strict_load_rejects_unnamed_genre_flags(spark, tmp_path):
    lines = datasets.to_numbered_lines(edition=["1|Film||||1|1"])
    data_dir = datasets.write_tables(
        tmp_path, movie_pipe_lines=lines, genre_lines=[(1, "Drama|0")]
    )
    with pytest.raises(MalformedInput, match="edition:1: unnamed genre flag"):
        loading.load_pipe_movies(spark, data_dir, strict=True)
    datasets.write_tables(
        tmp_path,
        movie_pipe_lines=lines,
        genre_lines=[(1, "Drama|0"), (2, ""), (3, "War|1")],
    )
    assert loading.load_pipe_movies(spark, data_dir, strict=True).collect() == [
        (1, "Film", ["Drama", "War"], 0)
    ]


def test_changed_input_for_loaded_run_date_raises_conflict(spark, tmp_path):
    def load_and_count(run_date):
        return loading.load_tab_ratings(
            spark, str(tmp_path), run_date, out_dir=f"{tmp_path}/out"
        ).count()

    (tmp_path / "u.data").write_text("1\t2\t3\t4\n")
    assert load_and_count("20170401") == load_and_count("20170401") == 1
    for changed_text in ("1\t2\t5\t4\n", "1\t2\t3\t4\n" * 2):
        (tmp_path / "u.data").write_text(changed_text)
        with pytest.raises(ConflictingOutput):
            load_and_count("20170401")
    assert load_and_count("20170402") == 2


@pytest.mark.parametrize(
    "files",
    [
        {
            "u.data": "7\t1\t5\t0\n8\t1\t2\t0\nbroken\n8\t2\t4\t0\n",
            "u.item": "1|Draft||||0|0\n1|Harbour, The||||1|1\n2|Other||||0|1\n",
            "u.genre": "Drama|0\nWar|1\n\n",
        },
        {
            "ratings.csv": "header\n7,1,5,0\n8,1,2,0\nbroken\n8,2,4,0\n",
            "movies.csv": 'header\n1,Draft,\n1,"Harbour, The",War|Drama\n2,Other,War\n',
        },
    ],
    ids=["tabs and bars", "commas"],
)
def test_missing_tables_fall_back_to_raw_files(spark, tmp_path, files):
    for name, text in {
        **files,
        "u.user": "7|50|F|writer|\n7|30|F|programmer|\n",
    }.items():
        (tmp_path / name).write_text(text)
    assert sorted(
        top_movies_per_genre(spark, str(tmp_path), min_raters=1).collect()
    ) == [
        (0, "Drama", 1, 1, "Harbour, The", 2, 3.5),
        (1, "War", 1, 2, "Other", 1, 4.0),
        (1, "War", 2, 1, "Harbour, The", 2, 3.5),
    ]
    datasets.write_file(tmp_path / "user_factors.parquet", "user_factors", [(7, [1.0])])
    assert friend_suggestions(spark, str(tmp_path)).collect() == [(7, 30)]
    assert loading.load_user_profiles(spark, str(tmp_path)).collect() == [
        (7, 30, "F", "programmer", "", "inserted")
    ]


def test_unions_rating_sources_but_rejects_ambiguous_movie_sources(spark, tmp_path):
    files = {
        "u.data": "7\t1\t5\t0",
        "ratings.csv": "header\n8,1,2,0",
        "u.item": "1|A",
        "movies.csv": "header\n1,B,",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    tables = Tables(spark, str(tmp_path))
    assert sorted(tables.ratings.collect()) == [(7, 1, 5.0, 0), (8, 1, 2.0, 0)]
    with pytest.raises(AmbiguousInput, match="movie_pipe_lines and movie_csv_lines"):
        tables.movies.count()


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ratings.csv"):
        loading.load_csv_ratings(spark, str(tmp_path))


@pytest.mark.parametrize("job", MERGES)
def test_upsert_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run, second_run = (
        job(spark, odd_dir, out_dir=str(tmp_path)).collect() for _ in range(2)
    )
    assert_same_rows([row[:-1] for row in second_run], [row[:-1] for row in first_run])
    assert "inserted" in {row.outcome for row in first_run}
    assert {row.outcome for row in second_run} <= {"kept", "replaced"}
