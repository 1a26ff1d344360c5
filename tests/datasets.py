"""Small test datasets. All users, titles and malformed lines are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from affinity.sources.tables import SCHEMAS

RANK = 6
HOT_MOVIE = 1
HOT_USER = 7

_ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}
_USERS = [-3, 0, *range(5, 400, 5), HOT_USER, 2**32 + 5, 2**62]
_MOVIES = [-8, HOT_MOVIE, *range(3, 150, 3), 2**32 + 1, 2**63 - 1]
_TITLES = [
    None,
    "",
    "  Padded (1990) ",
    "Twin (2001)",
    "Twin (2001)",
    'Harbour, The "Old" \\ | (1999)',
    "Žlutá 海 \U0001f3ac (2010)",
    "Long " * 400,
]
_RATING_FIELDS = [
    ["7", "1", "5", "1490000000"],
    ["7", "1", "5", "1490000000"],
    ["0005", "3", "10", "soon"],
    ["999999999999999999", "3", "4.50", ""],
    ["10", "6", "2", "1234567890123456789"],
    ["10", "9", "2", "14 "],
    ["1234567890123456789", "3", "4", "1"],
    [" 5", "3", "4", "1"],
    ["-3", "3", "4", "1"],
    ["٥", "3", "4", "1"],
    ["5\u0085", "3", "4", "1"],
    ['"5"', "3", "4", "1"],
    ["5", "x", "4", "1"],
    ["5", "3", "NaN", "1"],
    ["5", "3", "4.", "1"],
    ["5", "3", "1e1", "1"],
    ["5", "3", "4"],
    ["5", "3", "4", "1", ""],
    ["userId", "movieId", "rating", "timestamp"],
    ["", "", "", ""],
    [""],
]


def write_tables(data_dir, **rows_by_table):
    """Write every input table to ``data_dir``. Tables with no rows given are written empty."""
    for name in SCHEMAS:
        write_file(
            Path(data_dir) / f"{name}.parquet", name, rows_by_table.get(name, [])
        )
    return str(data_dir)


def write_file(path, table, rows):
    fields = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path, row_group_size=400)


def to_numbered_lines(**lines_by_file):
    return [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_edge_case_tables():
    """Generate tables with nulls, ties, duplicates, unmatched ids, and skew from a hot movie and a hot user."""
    rng = random.Random(11)
    return {
        "ratings": _make_ratings(rng),
        "movies": _make_movies(rng),
        "genres": [
            (0, "Drama"),
            (1, "Science Fiction"),
            (2, "Épopée"),
            (4, "Drama"),
            (2**40, "Never"),
        ],
        "user_profiles": _make_profiles(rng),
        "user_factors": _make_vectors(rng, [*_USERS[:2], *_USERS[14:], 9001]),
        "movie_factors": _make_vectors(rng, [*_MOVIES[:2], *_MOVIES[8:], 9002]),
        "rating_tab_lines": _make_rating_lines(rng, "\t"),
        "rating_csv_lines": _make_rating_lines(rng, ","),
        "movie_pipe_lines": _make_movie_pipe_lines(),
        "movie_csv_lines": _make_movie_csv_lines(),
        "user_lines": _make_user_lines(),
        "genre_lines": list(
            enumerate(
                ["Old|0", "", "No offset", "Action|1|extra", "New|00", "|2", "Bad| 3"],
                start=1,
            )
        ),
    }


def _make_ratings(rng):
    def make_rating(user, movie):
        rating = rng.choice([0.5, 1.0, 2.5, 3.0, 4.0, 4.5, 5.0, 5.0, 5.0])
        rated_at = rng.choice(
            [None, 0, *rng.sample(range(1_465_000_000, 1_488_000_000), 12)]
        )
        return user, movie, rating, rated_at

    raters = [user for user in _USERS if user not in (20, 300)]
    rows = [make_rating(rng.choice(raters), rng.choice(_MOVIES)) for _ in range(550)]
    rows += [make_rating(rng.choice(raters), HOT_MOVIE) for _ in range(550)]
    rows += [make_rating(HOT_USER, movie) for movie in _MOVIES[:-2] * 11]
    rows += [make_rating(5, movie) for movie in [*_MOVIES, 9002]]
    rows += [make_rating(user, 3) for user in raters[::2]]
    rows += [
        (10, 30, rating, 1_475_280_000) for rating in (-1.0, -0.0, 0.0, 3.25, 10.0)
    ]
    rows += [(100, 33, rating, 5) for rating in (None, math.nan, math.inf, -math.inf)]
    rows += [
        (None, 1, 5.0, 9),
        (100, None, 5.0, 9),
        (None, None, None, None),
        (8001, 8002, 5.0, 2**32),
    ]
    rows += rows[:40]
    rng.shuffle(rows)
    return rows


def _make_movies(rng):
    edge_case_flags = [None, [], ["0"] * 5, ["1"], [None, " 1", "1"], ["1"] * 9]
    rows = [(6, "Same (1980)", "", None, "url", ["1", "0"])]
    for i, movie in enumerate(
        [*(movie for movie in _MOVIES if movie not in (6, 60, 63)), 7003]
    ):
        flags = [rng.choice("001") for _ in range(5)]
        if i % 5 == 4:
            flags = edge_case_flags[i // 5 % len(edge_case_flags)]
        title = _TITLES[i // 2 % len(_TITLES)] if i % 2 == 0 else f"Film {movie} (1995)"
        rows.append(
            (
                movie,
                title,
                "07-Mar-1998",
                None,
                "url",
                ["1", "1"] if movie == HOT_MOVIE else flags,
            )
        )
    return rows


def _make_profiles(rng):
    ages = [None, -1, 0, 14, 36, 999, *[15, 22, 29, 35] * 4]
    occupations = [
        None,
        "",
        "Programmer",
        "programmer ",
        *["writer"] * 3,
        *["programmer"] * 8,
    ]
    users = [*(user for user in _USERS if user not in (15, 150)), 7001, 7002]
    return [
        (user, rng.choice(ages), "F", rng.choice(occupations), None) for user in users
    ]


def _make_vectors(rng, ids):
    """Generate factor vectors in multiples of 0.25 so that scores tie exactly. A third are identical."""

    def sample_vector():
        return [rng.randint(-6, 8) / 4 for _ in range(RANK)]

    shared_vector = sample_vector()
    vectors = [
        shared_vector if i % 3 == 2 else sample_vector() for i in range(len(ids))
    ]
    vectors[3] = vectors[10] = [0.0] * RANK
    vectors[6] = [4 * value for value in vectors[4]]
    rows = list(zip(ids, vectors))
    rng.shuffle(rows)
    return rows


def _make_rating_lines(rng, separator):
    def make_line():
        rated_at = rng.choice([0, 1_475_280_000, 1_490_000_000])
        movie = rng.choice([HOT_MOVIE, *rng.sample(_MOVIES[1:-1], 2)])
        return separator.join(
            map(str, (rng.choice(_USERS[1:-1]), movie, rng.choice("1355"), rated_at))
        )

    edge_case_lines = [separator.join(fields) for fields in _RATING_FIELDS]
    return to_numbered_lines(
        clean=[make_line() for _ in range(200)],
        odd=edge_case_lines,
        single=[edge_case_lines[-3]],
    )


def _make_movie_pipe_lines():
    first_file = [
        "1|Early (1995)|||url|1|1|0",
        '3|"Open quote|',
        "6|Same (1980)||||1|0",
        "9|",
        "12",
        "",
        "x|Bad id",
    ]
    second_file = [
        "1|Late (1995)|||url|0|1|1|1| 1|1",
        "15|Cut | by a bar|||url|1",
        "777|New||||1",
        "777|New||||1",
    ]
    return to_numbered_lines(
        Z=first_file, a=second_file, é=["0018|" + "Long " * 400 + "||||"]
    )


def _make_movie_csv_lines():
    valid_lines = [
        '11,"Harbour, The (1999)",Comedy|Drama',
        '11,"Harbour, The (1999)",Comedy',
        '12,"Say ""Hi""","A,B|""C"""',
        "13,Back\\slash,|",
        '14,"Ends in \\",',
        '15,"",""',
        "16,, Padded ",
        '17,"""",x',
        '18,"' + 'Long, ""very"" ' * 500 + '",x',
    ]
    malformed_lines = [
        '19,"Never closed,x',
        '20,Stray " quote,x',
        '21,"a"b,x',
        '"22",t,x',
        "23,t",
        "24,a,b,c",
        "",
    ]
    return to_numbered_lines(
        one=["movieId,title,genres", *valid_lines],
        two=["1,Not a header,x", *malformed_lines],
    )


def _make_user_lines():
    first_file = [
        f"{user}|{age}|M|programmer|1"
        for user, age in zip(_USERS[1:-1], [14, 15, 35, 36] * 30)
    ]
    second_file = [
        "5|40|F|writer|",
        '5|999|| "half|',
        "10|x|M|a|1",
        "15|2.5|M|a|1",
        "20||M|a|1",
        "25|3|M|a",
        "",
    ]
    return to_numbered_lines(
        B=first_file,
        a=[*second_file, "7|20|M|programmer|1", "7|20|M|programmer|1", "30|3|M|a|1|"],
    )
