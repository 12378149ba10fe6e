"""Small test tables. All rows are synthetic, and some are intentionally malformed."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us")
VECTOR = pa.list_(pa.float32())
RATING_FIELDS = {"user_id": ID, "movie_id": ID, "rating": pa.float64(), "ts": ID}
CSV_LINE_FIELDS = {"file_name": TEXT, "line_no": ID, "line": TEXT}
TABLE_FIELDS = {
    "ratings": RATING_FIELDS,
    "new_ratings": RATING_FIELDS | {"received_at": TIME},
    "movies": {"movie_id": ID, "title": TEXT, "genres": TEXT},
    "links": {"movie_id": ID, "imdb_id": TEXT, "tmdb_id": TEXT},
    "ratings_csv": CSV_LINE_FIELDS,
    "movies_csv": CSV_LINE_FIELDS,
    "links_csv": CSV_LINE_FIELDS,
    "user_factors": {"user_id": ID, "features": VECTOR},
    "movie_factors": {"movie_id": ID, "features": VECTOR},
    "served_recs": {
        "user_id": ID,
        "movie_id": ID,
        "title": TEXT,
        "predicted_rating": pa.float32(),
    },
    "lookup_requests": {
        "request_id": ID,
        "requested_at": TIME,
        "route": TEXT,
        "user_id": ID,
        "max_rows": pa.int32(),
    },
}

LEAST, GREATEST = -(2**63), 2**63 - 1
NAN, INFINITY = float("nan"), float("inf")
NEW_YEAR = datetime(2024, 1, 1)

EDGE_CASE_TITLES = [
    'Comma, "Quote" and \\Backslash\\',
    "  Padded (2001)  ",
    "Brackets (Director's Cut) (1984)",
    "No Space(1999)",
    " (2005)",
    "Wide Digits (１９９９)",
    "Ends in a Line Feed (2010)\n",
    "Two\nLines\r\nand a\rReturn",
    "\t",
    '"',
    '""',
    '\\"',
    "#comment",
    "null",
    "title",
    "\N{BYTE ORDER MARK}Marked",
    "Nul\0Inside",
    "～ sorts before an emoji by code point",
    "🎬" * 45,
    "e\N{COMBINING ACUTE ACCENT}" * 30,
    "Long " * 2000 + "(1950)",
]


def write_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    columns = TABLE_FIELDS[table_name]
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        path,
    )


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        write_file(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def number_lines(file_name: str, lines: list[str]) -> list[tuple]:
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, 1)]


def make_edge_case_csv() -> dict[str, list[tuple]]:
    ratings = [
        "\N{BYTE ORDER MARK}userId,movieId,rating,timestamp",
        *[
            "1,2,3.5,100",
            "1,2,3.5,100\r",
            "1,2,3.5,100\r\r",
            "",
            "\r",
            " ",
            ",,,",
            '"","","",""',
            '"7","8","4.0","9"',
        ],
        *[
            f"{GREATEST},{LEAST},-1,-0",
            f"{GREATEST + 1},1,1,1",
            f"1,1,1,{LEAST - 1}",
            "0" * 30 + "5,2,05.50,3",
        ],
        *[
            "2147483647,2147483648,4,-2147483649",
            "1,2,NaN,3",
            "1,2,3,5,4",
            "1,2,3.,4",
            "1,2,.5,4",
            "1,2,1e0,4",
        ],
        *[
            " 1,2,3,4",
            "+1,2,3,4",
            "1.0,2,3,4",
            "１,2,3,4",
            '"1,2,3,4',
            '1",2,3,4',
            '"1"2,2,3,4',
            '"1,5",2,3,4',
            "1,2,3",
        ],
        *[
            "userId,movieId,rating,timestamp",
            "1,2,3,2019-03-07",
            "1,2,3,4 ",
            "1," * 5000,
            "-,2,3,4",
        ],
    ]
    valid_ratings = [
        f"{user},{movie},{user * movie % 10 / 2 + 0.5},{user}"
        for user in range(20, 32)
        for movie in range(1, 9)
    ]
    movies = [
        "movieId,title,genres\r",
        *[
            '1,"Errand, The (2001)",Drama|Heist',
            '2,"""Go"", She Said",',
            '3,Back\\slash\\,"a\\"',
        ],
        *[
            ",No Id,x",
            '4,"",""',
            "5,  spaced  , y \r",
            '6,"Unclosed,Drama',
            '7,Mid"dle,Drama',
            '8,"a"b,Drama',
        ],
        *["9,Too,Many,Fields", "x,Text Id,g"],
        *[
            '10,"Return\rInside",g',
            "11,🎬 λ,g",
            '12,"' + 'long ""quoted"", ' * 3000 + '",g',
            '13,"""",","',
            "1,Again,g",
        ],
    ]
    links = [
        "movieId,imdbId,tmdbId",
        "1,0000123,007",
        '"2","0,1",',
        ",,",
        "3,tt1, 4",
        "x,1,2",
        "4,1",
        "1,0000123,007",
    ]
    header = ratings[0]
    return {
        "ratings_csv": number_lines("a.csv", ratings)
        + number_lines("b.csv", [header])
        + number_lines("c.csv", [header, *valid_ratings]),
        "movies_csv": number_lines("m.csv", movies),
        "links_csv": number_lines("l.csv", links),
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all tables with nulls, duplicates, ties, extreme values and skew (one hot user and one hot movie)."""
    rng = random.Random(seed)
    users = [LEAST, -1, 0, 2**31 - 1, 2**31, GREATEST, *range(1, 90)]
    movies = [LEAST, -5, 0, 2**40, GREATEST, *range(1, 140)]
    hot_user, hot_movie = users[4], movies[3]
    valid_stars = [half_stars / 2 for half_stars in range(1, 11)] * 4 + [
        0.75,
        3.25,
        3.35,
        3.8,
        3.9,
    ]
    invalid_stars = [None, NAN, INFINITY, 0.0, -0.0, 0.49, 5.01, -1.0]
    edge_timestamps = [
        None,
        LEAST,
        -1,
        0,
        86_399,
        253_402_300_799,
        253_402_300_800,
        1_600_000_000_000,
        GREATEST,
    ]

    def maybe_corrupt(value, edge_cases: list):
        return rng.choice(edge_cases) if rng.random() < 0.04 else value

    def random_rating(user: int, movie: int) -> tuple:
        ts = 1_500_000_000 + rng.randrange(300) * 40_000
        return (
            maybe_corrupt(user, [None]),
            maybe_corrupt(movie, [None]),
            maybe_corrupt(rng.choice(valid_stars), invalid_stars),
            maybe_corrupt(ts, edge_timestamps),
        )

    def random_vector() -> list[float]:
        return [max(0.0, rng.uniform(-0.1, 0.7)) for _ in range(40)]

    def random_datetime() -> datetime:
        return NEW_YEAR + timedelta(hours=rng.randrange(120))

    ratings = [
        random_rating(
            rng.choice(users), rng.choice(movies[: rng.choice([12, 40, 130])])
        )
        for _ in range(900)
    ]
    ratings += [random_rating(hot_user, movie) for movie in movies[:-6] * 2]
    ratings += [
        random_rating(user, movie)
        for user in users[:75]
        for movie in (hot_movie, *movies[30:44])
    ]
    ratings += [random_rating(500 + i // 2, rng.choice(movies)) for i in range(30)]
    ratings += [random_rating(users[7], 900 + i) for i in range(9)]
    ratings += [(users[8], hot_movie, 4.0, 1_500_000_000)] * 800
    new_ratings = [
        random_rating(rng.choice(users + [700, 701, 702] * 9), rng.choice(movies))
        for _ in range(400)
    ]
    new_ratings += rng.sample(ratings, 60) + [
        (hot_user, movie, 3.0, 1) for movie in movies
    ]

    genres = [
        "Drama",
        "Comedy|Drama",
        "Heist|Space|Drama",
        "drama",
        " Drama",
        "Space|Space",
        "Heist|",
        "|",
        "",
        None,
    ]
    titles = EDGE_CASE_TITLES + [None, "", "   "]
    catalog = [
        (movie, f"Film {movie} ({1950 + movie % 70})", rng.choice(genres))
        for movie in movies[24:125]
    ]
    catalog += [
        (movie, title, rng.choice(genres)) for movie, title in zip(movies, titles)
    ]
    catalog += [
        (rng.choice([None, *movies[40:60]]), title, rng.choice(genres))
        for title in titles
    ]
    catalog += [
        (movie, title, rng.choice(genres))
        for movie, title, _ in rng.sample(catalog, 30)
    ]

    external_ids = ["0000001", "1", "0042", "", " ", None]
    shared_vector = random_vector()
    scores = [
        4.125,
        4.375,
        2.675,
        0.005,
        0.0,
        -0.001,
        -3.5,
        10.0,
        10.5,
        12345.678,
        *(n / 4 for n in range(8, 21)),
    ]
    served_recs = [
        (user, rng.choice(movies[:60]), rng.choice(titles), rng.choice(scores))
        for user in users[::2] + [800]
        for _ in range(rng.choice([3, 12, 25]))
    ]
    served_recs += [
        (hot_user, movie, f"Film {movie} ({1950 + movie % 70})", rng.choice(scores))
        for movie in movies * 2
    ]
    limits = [None, None, -(2**31), -1, 0, 1, 7, 100, 101, 2**31 - 1]
    request_users = users + [hot_user] * 40 + [800, 999]
    return make_edge_case_csv() | {
        "ratings": rng.sample(ratings, len(ratings)),
        "new_ratings": [
            (*row, random_datetime())
            for row in new_ratings + rng.sample(new_ratings, 50)
        ],
        "movies": catalog,
        "links": [
            (rng.choice([None, 999, *movies]), *rng.choices(external_ids, k=2))
            for _ in range(170)
        ]
        * 2,
        "user_factors": [(user, random_vector()) for user in [*users[:70], 801]]
        + [(users[70], [0.0] * 40)],
        "movie_factors": [
            (movie, shared_vector if movie % 5 == 0 else random_vector())
            for movie in movies[:110]
        ],
        "served_recs": served_recs,
        "lookup_requests": [
            (
                request_id,
                random_datetime(),
                rng.choice(["recommendations", "history"]),
                rng.choice(request_users),
                rng.choice(limits),
            )
            for request_id in range(-5, 400)
        ],
    }
