"""Small input tables of edge-case rows. All data, including the malformed text, is synthetic."""

import math
import random
import zipfile
from datetime import datetime, timedelta

from tests.helpers import DAY, write_table, make_zip

# Negative ids, ids beyond 32 bits, and user ids that overlap with item ids.
USERS = [-7, 0, 2**40 + 1, *range(1, 58)]
ITEMS = [-3, 2**40 + 2, *range(1, 29)]
# Days around the Unix epoch (1970-01-01) and two later year boundaries.
DAYS = [start + offset for start in (0, 365, 1096) for offset in range(-10, 10)]

RATING_LINES = [
    "1::2::3.5::43199",
    "1::2::3.5::43199",
    " 1 :: 02 :: 4 :: 43200 \r",
    "-1::-2::-1::-43201",
    "1::2::3::4\r\r",
    "1::2::3::4\n",
    "\t1::2::3::4",
    "+1::2::3.::4",
    "1::2::.5::12345678901",
    "999999999999999999::1000000000000000000::1e3::9999999999",
    "1::１２::NaN::5",
    "1::::NA::5",
    "1:::2::3,5::4",
    "1::2::3",
    "1::2::3::4::",
    "user::item::rating::seconds",
    "",
    "\r",
]
MOVIE_LINES = [
    '1::"Q" story: two (1999)::Drama',
    "2::Short",
    "3::T::A::B",
    "4::Film 4::Farce|Saga",
    " 5 :: padded ::Saga\r",
    "05::Später (2001)::",
    "6",
    "7:::colon::x\r\r",
    "900::New::Farce",
    "x::No id::Farce",
    "",
]
GENRES = [
    "Farce|Saga",
    None,
    "",
    "(no genres listed)",
    " Farce | Saga|",
    "Saga|Saga",
    "farce",
    "Fable|(no genres listed)",
    "\tSaga| |",
]
TITLES = [None, "", "  ", "Twin (1990)", " twin (1990) ", "Élan", "élan"]


def random_rating(rng):
    """Generate a skewed rating row: one user and one item each get about a third of the rows."""
    user = 1 if rng.random() < 1 / 3 else rng.choice(USERS)
    item = 2 if rng.random() < 1 / 3 else rng.choice(ITEMS)
    rating = min(10, max(1, round(rng.gauss(6 + item % 3 - user % 2, 1.6)))) / 2
    ts = rng.choice(DAYS) * DAY + rng.choice(
        [0, 1800, 3601, 43199, 43200, rng.randrange(DAY)]
    )
    row = [user, item, rating, ts]
    fault_code = rng.randrange(100)
    if fault_code < 4:
        row[fault_code] = None
    elif fault_code < 7:
        row[2] = rng.choice([math.nan, math.inf, -math.inf, -1.0, 0.0, 3.25, 10.0])
    elif fault_code < 13:
        row[fault_code % 2] = rng.randrange(1000, 2000)
    return tuple(row)


def ratings(rng):
    rows = [random_rating(rng) for _ in range(1500)]
    burst_rows = [
        (3, rng.choice(ITEMS), 3.0, 5 * DAY + second) for second in range(120)
    ]
    disconnected_rows = [
        (5000, 5000, 4.0, 0),
        (5001, 5000, 2.0, 0),
        (5001, 5001, 3.0, 0),
    ]
    return rows + rows[:40] + burst_rows + disconnected_rows


def feed(rng, rating_rows):
    events = [random_rating(rng) for _ in range(300)]
    events += [(u, i, 1.5, ts) for u, i, _, ts in rating_rows[:30]]
    delays = [-5, 0, DAY, DAY + 0.001, 400 * DAY]
    rows = [
        (
            event_id,
            *event,
            datetime(1970, 1, 1) + timedelta(0, (event[3] or 0) + rng.choice(delays)),
        )
        for event_id, event in enumerate(events + events[:10])
    ]
    return rows + rows[::7]


def archives(rating_rows):
    def format_rows(rows, line_end="\n"):
        return line_end.join("::".join(map(str, row)) for row in rows)

    valid_zip = make_zip(
        {
            "export/ratings.dat": format_rows(rating_rows[:900])
            + "\n"
            + "\n".join(RATING_LINES),
            "export/movies.dat": "\n".join(MOVIE_LINES) + "\n",
            "export/old_ratings.dat": "9::9::9::9\n",
        }
    )
    uncompressed_zip = make_zip(
        {
            "ratings.dat": format_rows(rating_rows[900:], "\r\n"),
            "a/movies.dat": b"2::Caf\xe9::A\r\n2::B\xff::B\r",
        },
        zipfile.ZIP_STORED,
    )
    contents = [
        valid_zip,
        uncompressed_zip,
        valid_zip,
        valid_zip[: len(valid_zip) // 2],
        b"",
        b"",
        b"not a zip",
        uncompressed_zip.replace(b"Caf", b"Cab"),
        make_zip(
            {
                "ratings.dat": "",
                "b/movies.dat": "3::B::",
                "a/movies.dat": "3::A::\n\n3::C::",
            }
        ),
        make_zip(
            {
                "Ratings.dat": "1::1::1::1",
                "x/ratings.dat": "\n",
                "y/ratings.dat": "1::1::1::1",
            }
        ),
        make_zip({}),
    ]
    return [
        (archive_id, "upload.zip", content)
        for archive_id, content in enumerate(contents, start=-1)
    ]


def write_all_tables(data_dir):
    rng = random.Random(7)
    rating_rows = ratings(rng)
    probe_rows = [random_rating(rng) for _ in range(300)] + [
        (3, 2, 4.0, 5 * DAY),
        (None, None, 3.0, 0),
    ]
    movie_ids = [item for item in ITEMS if item != 9] + [700, 701]
    movies = [
        (
            item,
            TITLES[item - 10] if 10 <= item < 17 else f"Film {item}",
            GENRES[(item - 4) % 9],
        )
        for item in movie_ids
    ]
    write_table(data_dir, "ratings", rating_rows)
    write_table(
        data_dir,
        "probe_ratings",
        [(row_id, *row) for row_id, row in enumerate(probe_rows)],
    )
    write_table(data_dir, "rating_feed", feed(rng, rating_rows))
    write_table(data_dir, "movies", movies)
    write_table(
        data_dir,
        "genre_names",
        [("Fable",), ("Farce",), ("Saga",), ("(no genres listed)",)],
    )
    write_table(data_dir, "rating_lines", list(enumerate(RATING_LINES)))
    write_table(data_dir, "movie_lines", list(enumerate(MOVIE_LINES)))
    write_table(data_dir, "rating_archives", archives(rating_rows))
