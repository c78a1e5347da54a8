"""Small edge-case feeds. All rows, corrupt lines, archives and payloads are synthetic test data."""

import io
import json
import random
import zipfile
from datetime import timedelta

import pyarrow.parquet as pq

from reeltally.functions.calendar import DAY, MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from reeltally.sources.tables import SCHEMAS
from tests.support import make_arrow_table, epoch, rating, parse_utc

MAX_LONG = 2**63 - 1
NAN = float("nan")

RATINGS_CSV = (
    "userId,movieId,rating,timestamp\n1,10,4.0,1704067200\n2,10,3.0,1704067201\n"
)
MOVIES_CSV = 'movieId,title,genres\n10,"Alpha, The (1999)",Drama|War\n'

RATING_LINES = [
    "1,10,0.5,1704067200",
    "1,10,0.5,1704067200",
    '"2","10","5.0","1704153599"',
    " 3 , +0010 , 3.25 ,1704153600 ",
    "4,99,4e0,-1,surplus,fields",
    "5,,.5,0",
    '6,20,"",1704067200',
    "7,20,NaN,1704067200",
    "8,20,5.,1704067200000",
    "9,20,5.5",
    "10,20",
    '11,20,"3,5",1704067200',
    "12,20,4f,1704067200",
    "13,20,\t4.0,1704067200",
    "14,1.0,4.0,1e9",
    f"{MAX_LONG},{MAX_LONG + 1},4.0,-{MAX_LONG + 1}",
    "15,20,4.0,2024-01-01",
    "16,20, ,1704067200",
    "\u0661\u0667,20,4.0,1704067200",
    "#18,20,4.0,1704067200",
    f"19,20,4.0,{MIN_EPOCH_SECONDS}",
    f"19,20,4.0,{MAX_EPOCH_SECONDS}",
    "20,20,4.0,1704067200" + ",x" * 30_000,
    "21,20,1e999,1704067200",
    "userId,movieId,rating,timestamp",
    "1;10;4.0;1704067200",
    ",,,",
    '""',
    "\t",
    "",
    "   ",
]

MOVIE_LINES = [
    '10,"Alpha, The (1999)",Drama|War',
    "10,Zeta (1999),Drama",
    '20,"Say ""Hi"", Bo (2002)",Comedy',
    '21,"Ends in a backslash\\",Comedy',
    '22,"""",""',
    " 23 , Padded , Drama ",
    "24,Back\\slash",
    "25,,Horror,surplus",
    '26,"' + 'Long, ""long"" ' * 5_000 + '",Drama',
    "27,\uff5e,Drama",
    "27,\U0001f39e,Drama",
    '28,5" disc,Drama',
    "1,,",
    "m30,Bad id,Drama",
    ",No id,Drama",
    "",
    " ",
]

MOVIES = [
    (10, "Alpha, The (1999)", "Drama|War"),
    (10, "Alpha, The (1999)", "Drama|War"),
    (10, "Zeta (1999)", "Comedy"),
    (10, None, "Action"),
    (20, 'Say "Hi", Bo (2002)  ', " Comedy |comedy||DRAMA"),
    (1, "", ""),
    (2, None, None),
    (2, None, "Horror"),
    (3, "  ALPHA,  the (1999) ", None),
    (4, "Éclair (2001-2003)", "|"),
    (5, "e\u0301clair (2001-2003)", "Drama"),
    (6, "éclair (2001-2003)", "Drama"),
    (7, "   ", "Drama"),
    (8, "Line break (2004)\n", "Drama"),
    (27, "\U0001f39e", "Drama"),
    (27, "\uff5e", "Drama"),
    (30, "Unrated (0010)", "Horror"),
    (MAX_LONG, "Largest (2020)", "War"),
    (None, "No id A", "Drama"),
    (None, "No id B", "Drama"),
]


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def drop(ratings=RATINGS_CSV, movies=MOVIES_CSV, compression=zipfile.ZIP_DEFLATED):
    return make_zip(
        {"drop/ratings.csv": ratings, "drop/movies.csv": movies}, compression
    )


# Pairs of archive bytes and expected status.
ARCHIVES = [
    (drop(), "ok"),
    (drop("\ufeff" + RATINGS_CSV.replace("\n", "\r\n") + "  \r\n\r\n3,10,x,5"), "ok"),
    (
        drop(
            'device,"timestamp",rating,movieId,userId\n"a,b",1704067200,"4.5", 10\ntv\n',
            'genres,title,movieId\nWar,"A ""B""\u2028, C",10\nWar,,11\n',
        ),
        "ok",
    ),
    (drop()[:-30], "unreadable"),
    (b"<html>", "unreadable"),
    (b"", "unreadable"),
    (
        drop(compression=zipfile.ZIP_STORED).replace(b"2,10,3.0", b"2,10,5.0"),
        "unreadable",
    ),
    (make_zip({}), "missing_ratings"),
    (
        make_zip({"old_ratings.csv": RATINGS_CSV, "movies.csv": MOVIES_CSV}),
        "missing_ratings",
    ),
    (
        make_zip({"ratings.csv": RATINGS_CSV, "Movies.csv": MOVIES_CSV}),
        "missing_movies",
    ),
    (
        make_zip(
            {
                "a/ratings.csv": RATINGS_CSV,
                "b/ratings.csv": RATINGS_CSV,
                "movies.csv": "",
            }
        ),
        "ambiguous",
    ),
    (drop("userId,movieId,rating\n1,10,4.0\n"), "missing_column"),
    (drop(movies=""), "missing_column"),
    (
        drop(
            "userId,movieId,rating,timestamp\n \n", "movieId,title,genres\n10,!First,"
        ),
        "empty_ratings",
    ),
    (drop(movies="movieId,title,genres"), "empty_movies"),
]


def _make_ratings(rng):
    timestamps = [
        None,
        0,
        -1,
        MIN_EPOCH_SECONDS - 1,
        MAX_EPOCH_SECONDS + 1,
        MAX_LONG,
        -MAX_LONG - 1,
        1704067200000,
    ]
    timestamps += [
        1698539400,
        1698543000,
        epoch("2024-03-30 23:00"),
        epoch("2024-08-31 23:59:59"),
    ]
    rows = [rating(1, 10, 4.0, ts) for ts in timestamps]
    rows += [
        rating(2, 40, 3.0, MIN_EPOCH_SECONDS),
        rating(2, 41, 3.0, MAX_EPOCH_SECONDS),
    ]
    rows += [rating(2, 42, 3.0, "1582-10-10")]
    rows += [
        rating(3, 20, value)
        for value in (None, NAN, 0.0, -0.0, 0.25, 5.5, float("inf"))
    ]
    rows += [
        rating(None, None, 2.0, None),
        rating(MAX_LONG, MAX_LONG),
        rating(MAX_LONG - 1, -5),
    ]
    rows += [rating(4, 20, 3.0, "2024-02-02", run=2)] * 31 + [
        rating(4, 20, 4.0, "2024-02-02")
    ]
    rows += [
        rating(5, 20, 3.0, epoch("2024-01-31 23:30") + offset)
        for offset in (0, 1800, 3601)
    ]
    rows += [
        rating(6, 20, 3.0, "2024-06-28", ts)
        for ts in ("2024-06-30 23:59:59.9", "2024-07-01")
    ]
    rows += [
        rating(7, 20, 3.0, "2024-03-03", f"2024-03-04 12:00:00.{tenths}")
        for tenths in (0, 5)
    ]
    for _ in range(1_500):
        run_key = rng.randrange(3, 25)
        ingested_at = parse_utc("2024-01-01 14:00:00.25") + timedelta(days=15 * run_key)
        delay = rng.choice([-60, 0, DAY, DAY + 1, 7 * DAY, rng.randrange(90 * DAY)])
        rows.append(
            (
                rng.choice([None, *range(1, 31)]),
                rng.choice([None, 10, 10, 10, 10, 20, 27, 99, *range(1, 15)]),
                rng.choice(
                    [None, 7.0, *[quarters / 4 for quarters in range(2, 21)] * 10]
                ),
                int(ingested_at.timestamp()) - delay,
                ingested_at,
                run_key,
            )
        )
    return rows + rows[-100:]


def _make_changes(rng):
    timestamps = [
        parse_utc("2024-01-01") + timedelta(days=40 * i, microseconds=i % 2)
        for i in range(9)
    ]
    rows = []
    for change_id in range(120):
        title_and_genres = rng.choice(
            [("A", "x"), ("A", None), (None, None), ("", ""), MOVIES[0][1:]]
        )
        movie_id = rng.choice([None, 10, 10, 10, 99, 100, *range(1, 9)])
        rows.append(
            (
                change_id,
                movie_id,
                *title_and_genres,
                rng.random() < 0.25,
                rng.choice(timestamps),
            )
        )
    return rows + rows[::7]


def _make_messages():
    item = {"user_id": 1, "movie_id": 10, "rating": 4, "rating_ts": 1704067200}
    edge_case_items = [
        item,
        item,
        {
            "user_id": "1",
            "movie_id": 1.5,
            "rating": "n/a",
            "rating_ts": None,
            "device": "tv",
        },
        {
            "user_id": MAX_LONG,
            "movie_id": MAX_LONG + 1,
            "rating": 1e-3,
            "rating_ts": -1,
        },
        {"user_id": {"id": 1}, "movie_id": [10], "rating": True, "rating_ts": 7.0},
        {},
        None,
        5,
    ]
    valid_payload = json.dumps(
        {"ingestion_event": {"run_id": "night"}, "ratings": [item]}
    )
    payloads = [
        valid_payload,
        json.dumps(
            {"ratings": edge_case_items, "ingestion_event": {"run_id": None}}, indent=2
        ),
        json.dumps({"ingestion_event": 5, "ratings": [item]}),
        json.dumps({"ingestion_event": {"run_id": ""}, "ratings": [item]}),
        json.dumps({"ratings": []}),
        json.dumps({"ratings": item}),
        json.dumps({"layer": "gold"}),
        valid_payload[:-1],
        valid_payload + " and more",
        valid_payload.replace('"', "'"),
        f"[{valid_payload}]",
        "",
        None,
    ]
    messages = [("in", payload) for payload in payloads]
    messages += [(channel, valid_payload) for channel in ("out", "IN", "in ", "", None)]
    rows = [
        (
            message_id,
            channel,
            payload,
            parse_utc("2024-01-31 23:00") + timedelta(hours=9 * message_id),
        )
        for message_id, (channel, payload) in enumerate(messages)
    ]
    return rows + rows[::3]


def make_edge_case_feeds():
    rng = random.Random(7)
    files = {
        "faulty.csv": RATING_LINES,
        "blank.csv": ["", " "],
        "just-passing.csv": ["1,10,4.0,1704067200"] * 99 + ["1,10,,1704067200", ""],
        "just-failing.csv": ["1,20,4.0,1704067200"] * 98 + ["1,20,9,1704067200"],
    }
    lines = [(name, line) for name, content in files.items() for line in content]
    string_values = [None, "", " ", "given"]
    return {
        "ratings": _make_ratings(rng),
        "movies": MOVIES,
        "rating_lines": [
            (line_number, name, rng.randrange(24), line)
            for line_number, (name, line) in enumerate(lines)
        ],
        "movie_lines": list(enumerate(MOVIE_LINES)),
        "source_archives": [
            (index - 2, "../_drop é*.zip", content)
            for index, (content, _) in enumerate(ARCHIVES)
        ],
        "queue_messages": _make_messages(),
        "movie_changes": _make_changes(rng),
        "change_arrivals": [
            (
                change_id % 110,
                parse_utc("2024-01-01 14:00:00.25")
                + timedelta(days=change_id * 45 % 400),
            )
            for change_id in range(130)
        ],
        "ingest_runs": [
            (
                run_key,
                parse_utc("2024-01-01") + timedelta(days=rng.randrange(10)),
                rng.choice(string_values),
                rng.choice(string_values),
                rng.choice([None, parse_utc("2024-01-01")]),
                rng.choice(string_values),
            )
            for run_key in range(2, 30)
        ],
    }


def write_feeds(folder, **feeds):
    """Write each feed to `folder` as Parquet. Omitted feeds are written as empty tables."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, feeds.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
