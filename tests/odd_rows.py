"""Edge-case test rows for every job. All rows, including the malformed lines, are synthetic."""

import math

from marquee.sources import tables

NAN, INF = math.nan, math.inf
MAX_ID, MIN_ID = 2**63 - 1, -(2**63)
# IDs and sequence numbers at or above this value don't occur in the sample data.
M = U = SEQ = 9_000_000_000
RATING_LOG_PREFIX = "MOVIE_RATING_PREFIX:"
NOW = 1_720_000_000


def _add_sequence_ids(rows: list[tuple]) -> list[tuple]:
    return [(SEQ + index, *row) for index, row in enumerate(rows)]


def _make_vector(*leading_values: float | None) -> list[float | None]:
    return [*leading_values, *[0.0] * (50 - len(leading_values))]


MOVIES = [
    (
        M + 1,
        "Salt Road",
        "salt salt road",
        "",
        " march 9, 2030 ",
        "",
        "",
        "Musical|Postwar",
        "A. Vale",
        "C. Moss",
    ),
    (
        M + 2,
        "Salt Road",
        "salt salt road",
        "",
        "February 30, 2031",
        "",
        "",
        "Musical|Postwar",
        "A. Vale",
        "C. Moss",
    ),
    (
        M + 3,
        "Ça 🎬 霧²",
        "éclair x_y",
        None,
        "March 9, 2031\n",
        None,
        None,
        " drama |DRAMA||drama",
        None,
        "",
    ),
    (
        M + 4,
        "",
        "!!!",
        "",
        "March  9, 2032",
        "",
        "",
        "Science\tFiction|Драма|ab",
        "",
        "",
    ),
    (M + 5, *[None] * 9),
    (
        M + 6,
        "Leap",
        None,
        None,
        "February 29, 2028",
        None,
        None,
        "TV Movie|x",
        None,
        None,
    ),
    (MAX_ID, "Last", None, None, "MAY 01, 2028", None, None, "War", None, None),
]

RATINGS = [
    *[(U + 1, M + 1, 4.0, NOW)] * 3,
    (U + 1, M + 1, 2.0, NOW * 1000 + 1),
    (U + 1, M + 1, NAN, NOW * 1000 + 2),
    (U + 1, M + 2, INF, None),
    (U + 2, M + 2, 0.25, 1_262_303_999),
    (U + 2, M + 3, 0.24999999999999997, 1_262_304_000),
    (U + 2, M + 4, 5.25, -5),
    (U + 2, M + 6, 3.0, 253_402_300_799_999),
    (U + 2, M + 6, 3.5, 253_402_300_800_000),
    (U + 3, M + 5, None, None),
    (U + 3, M + 99, -INF, 99_999_999_999),
    (U + 4, M + 3, 1.0, None),
    (U + 4, M + 4, 2.0, None),
    (MIN_ID, MAX_ID, 4.5, 100_000_000_000),
]

TAGS = [
    (U + 1, M + 1, "Salt", NOW),
    (U + 1, M + 1, "salt", NOW),
    (U + 2, M + 1, "salt", None),
    (U + 2, M + 1, "salt ", None),
    (U + 1, M + 2, "", NOW),
    (U + 1, M + 3, None, NOW),
    (U + 1, M + 4, "a|b", NOW),
    (U + 1, M + 4, "～", NOW),
    (U + 1, M + 4, "🎬", NOW),
    (U + 1, M + 99, "gone", NOW),
]

USERS = [
    ("odd one", U + 1, False, 5, ["Science fiction", None, "war"]),
    ("odd twin", U + 1, True, 5, None),
    ("odd two", U + 2, False, 6, [None]),
    ("odd three", U + 3, True, 7, []),
    ("odd four", U + 4, False, 7, [" War", "War"]),
    ("odd five", U + 5, False, 7, ["Music"]),
    ("odd idle", U + 9, False, 7, ["Tv movie"]),
    ("odd least", MIN_ID, False, 8, ["Drama", "War", "Music"]),
    ("odd owner", 96354, False, 9, ["Drama"]),
]

IMPORT_LINES = _add_sequence_ids(
    [
        ("movies", f" +0{M + 1} ^ First\t^^^^^^Drama^^\r"),
        ("movies", f"{M + 1}^Second^^^^^^Drama|War^^ "),
        ("movies", f"{MAX_ID + 1}^^^^^^^^^"),
        ("movies", f"{MIN_ID}^^^^^^^^^"),
        ("movies", "\x7f5^^^^^^^^^"),
        ("movies", "17"),
        ("movies", " \t\r"),
        ("ratings", f"1,{M + 1},+4.50,\x005\r"),
        ("ratings", "1,2,4.,5"),
        ("ratings", "1,2,1e3,5"),
        ("ratings", "1,2,NaN,5"),
        ("ratings", "1.0,2,4,5"),
        ("ratings", "١,2,4,5"),
        ("ratings", ",,,"),
        ("ratings", "1,2,4,5,"),
        ("tags", f'1,{M + 1}, " say ""hi"", twice " ,5'),
        ("tags", f'1,{M + 1},",5'),
        ("tags", f'1,{M + 1},"",5'),
        ("tags", f'1,{M + 1},a,"b"",,5'),
        ("tags", "1,2,3"),
        ("tags", f"x, 0{M + 1} "),
        ("ids", f",x, 00{M + 1}\r,{M + 1}"),
        ("posters", "not a feed of ours"),
    ]
)

APP_LOG = _add_sequence_ids(
    [
        (f"{RATING_LOG_PREFIX}1|2|3|4",),
        (f"{RATING_LOG_PREFIX}{U + 1}|{M + 1}|3|4 {RATING_LOG_PREFIX}5|6|7|8",),
        (f"🎬{RATING_LOG_PREFIX} +0{U + 5} |{M + 1}\t| 4.50 |{NOW}\r",),
        (f"x{RATING_LOG_PREFIX}{U + 5}|{M + 2}|{'9' * 400}|{NOW + 1}",),
        (f"x{RATING_LOG_PREFIX}",),
        (f"x{RATING_LOG_PREFIX}1|2|3|4|",),
        (f"x{RATING_LOG_PREFIX}1|2|NaN|4",),
        (f"x{RATING_LOG_PREFIX.lower()}1|2|3|4",),
    ]
)

EVENTS = _add_sequence_ids(
    [
        (U + 1, M + 1, 1.5, NOW + 5),
        (U + 1, M + 1, 5.0, NOW + 4),
        (U + 1, M + 6, NAN, NOW + 9),
        (U + 5, M + 1, 3.0, NOW),
        (U + 5, M + 1, 3.5, NOW),
        (U + 5, M + 2, 1e-4, 1_500_000_000),
        (U + 5, M + 2, 4.25, -7),
        (U + 6, M + 5, INF, NOW),
        (U + 7, M + 99, 4.0, NOW),
        (U + 3, M + 5, 2.0, NOW),
        (MIN_ID, MAX_ID, 0.0, NOW),
    ]
)

REQUESTS = _add_sequence_ids(
    [
        *[
            (NOW * 1000 + offset, endpoint, name, None, num, None)
            for endpoint in ("guess", "wish", "myrate")
            for name, *_ in USERS
            for offset, num in ((-1, None), (0, 2), (9_000, 2**31 - 1), (0, -(2**31)))
        ],
        (0, "guess", "Odd one", None, 6, None),
        *[
            (0, endpoint, "odd twin", mid, num, None)
            for endpoint in ("same", "info", "tag", "mytag")
            for mid, num in ((M + 1, 3), (M + 1, 2**31 - 1), (M + 99, 3), (None, 3))
        ],
        *[
            (0, "search", None, None, None, text)
            for text in ("SALT, salt road!", "road salt", "霧² e", "_", None)
        ],
        *[
            (0, "genres", None, None, None, text)
            for text in ("War", " war ", "wra", "драм", "musicla")
        ],
        *[(0, "genres", None, None, None, text) for text in ("ab", "abc", "x", " ")],
    ]
)

CHANGES = _add_sequence_ids(
    [
        *[
            (7, "register", name, None, None, None)
            for name in ("Aa", "BB", "Aa", "abc", "🎬x", None)
        ],
        (7, "register", "polygenelubricants", None, None, None),
        (8, "pref", "Aa", None, None, ",War, Drama,,War"),
        (8, "pref", "odd twin", None, None, ","),
        (8, "pref", "odd two", None, None, "Music"),
        (8, "pref", "odd three", None, None, None),
        (8, "pref", "odd late", None, None, "Lost"),
        (9, "register", "odd late", None, None, None),
        (9, "pref", "odd four", None, None, "Lost"),
        (9, "remove_user", "odd four", None, None, None),
        (9, "pref", "odd four", None, None, "Lost too"),
        (3, "register", "odd four", None, None, None),
        (2, "register", "odd four", None, None, None),
        (9, "pref", "odd four", None, None, "Kept"),
        (9, "remove_user", "BB", None, None, None),
        *[
            (9, "newtag", None, U + 1, mid, text)
            for mid in (M + 1, M + 2, M + 5, M + 99)
            for text in ("", "salt", "?")
        ],
        (9, "newtag", None, U + 1, M + 6, ""),
        (9, "newtag", None, None, M + 1, "nobody's"),
        (9, "remove_tag", None, U + 1, M + 1, "salt"),
        (9, "remove_tag", None, U + 1, M + 3, None),
        (9, "remove_rating", None, U + 1, M + 1, None),
        (9, "remove_rating", None, None, M + 2, None),
        (9, "remove_movie", None, None, M + 2, None),
        (9, "rename", "odd one", U + 1, M + 1, "unknown kind"),
    ]
)

MOVIE_FACTORS = [
    (M + 1, _make_vector(3.0, 4.0)),
    (M + 2, _make_vector(3.0, 4.0)),
    (M + 3, _make_vector(1.0, None)),
    (M + 4, _make_vector(INF)),
    (M + 5, [1.0] * 49),
    (M + 6, []),
    (M + 99, _make_vector(30.0, 40.0)),
    (MAX_ID, _make_vector(1.0)),
]

USER_FACTORS = [
    (U + 1, _make_vector(1.0, 1.0)),
    (U + 2, _make_vector()),
    (U + 3, [1.0] * 51),
    (MIN_ID, _make_vector(NAN)),
]

NEIGHBOURS = [
    *[(M + 1, M + neighbour_offset, 0.75) for neighbour_offset in (1, 2, 3, 6, 99)],
    (M + 1, M + 4, -0.5),
    (M + 3, M + 1, 0.6),
    (M + 4, M + 1, 0.9),
    (M + 6, M + 1, 0.8),
    (M + 6, M + 2, 0.7),
    (M + 99, M + 1, 0.8),
]

EDGE_CASE_ROWS = {
    tables.MOVIES: MOVIES,
    tables.RATINGS: RATINGS,
    tables.TAGS: TAGS,
    tables.USERS: USERS,
    tables.IMPORT_LINES: IMPORT_LINES,
    tables.APP_LOG: APP_LOG,
    tables.RATING_EVENTS: EVENTS,
    tables.REQUESTS: REQUESTS,
    tables.CHANGES: CHANGES,
    tables.MOVIE_FACTORS: MOVIE_FACTORS,
    tables.USER_FACTORS: USER_FACTORS,
    tables.NEIGHBOURS: NEIGHBOURS,
}
