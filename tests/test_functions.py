"""Tests for column expressions against hand-computed values."""

import math
import random
import struct
from datetime import date

import pytest
from pyspark.sql import functions as F

from marquee.functions import numbers, text, times
from tests.support import make_df


@pytest.fixture
def evaluate(spark):
    def apply(function, data_type, values):
        input_df = make_df(
            spark, f"place int, value {data_type}", enumerate(values)
        ).orderBy("place")
        return [row[0] for row in input_df.select(function(F.col("value"))).collect()]

    return apply


CASES = [
    (
        numbers.is_finite,
        "double",
        {0.0: True, -1e308: True, math.nan: False, -math.inf: False, None: None},
    ),
    (
        numbers.rounded,
        "double",
        {1 / 3: 0.333333333, -1 / 1024: -0.000976563, 1e300: 1e300, None: None},
    ),
    (times.whole_seconds, "bigint", {1999: 1, 0: 0, -1: -1, -1000: -1, -1001: -2}),
    (
        times.epoch_seconds,
        "bigint",
        {10**11 - 1: 10**11 - 1, 10**11 + 999: 10**8, 2**63 - 1: (2**63 - 1) // 1000},
    ),
    (times.epoch_milliseconds, "bigint", {5: 5000, 10**11: 10**11, -(2**63): None}),
    (
        times.year_month,
        "bigint",
        {1262303999: 200912, 1262304000: 201001, 1262304000000: 201001, 0: 197001},
    ),
    (
        times.year_month,
        "bigint",
        {-1: None, 253402300799999: 999912, 253402300800000: None, 2**63 - 1: None},
    ),
    (
        times.release_date,
        "string",
        {" MARCH 9, 1999 ": date(1999, 3, 9), "May 31, 2001": date(2001, 5, 31)},
    ),
    (
        times.release_date,
        "string",
        dict.fromkeys(["Mar 9, 1999", "June 31, 2001", "May 0, 2001"]),
    ),
    (times.release_date, "string", dict.fromkeys(["May 1, 0000", "", None])),
    (text.unpadded, "string", {"\x00\t a b \r\n": "a b", " a\x7f": " a\x7f"}),
    (
        text.parse_integer,
        "string",
        {
            " +007\r": 7,
            str(-(2**63)): -(2**63),
            str(2**63): None,
            "1.0": None,
            "": None,
        },
    ),
    (
        text.parse_decimal,
        "string",
        {"4": 4.0, " -0.50 ": -0.5, "4.": None, ".5": None, "1e3": None, "NaN": None},
    ),
    (
        text.unquoted,
        "string",
        {'"a ""b"""': 'a "b"', '"': '"', '""': "", 'a""b': 'a""b'},
    ),
    (
        text.search_terms,
        "string",
        {"Ça-va, 2² x_Y": ["ça", "va", "2²", "x", "y"], "ét": ["e", "t"], "?": []},
    ),
    (
        text.genre_words,
        "string",
        {"Science Fiction||Sci-Fi\t": ["science", "fiction", "sci-fi"], None: []},
    ),
    (
        text.name_hash,
        "string",
        {"abc": 96354, "Aa": 2112, "BB": 2112, "polygenelubricants": -(2**31), "": 0},
    ),
    (text.name_hash, "string", {"🎬": 0xD83C * 31 + 0xDFAC}),
    (
        text.shortest_decimal,
        "double",
        {4.0: "4.0", 4.25: "4.25", 0.001: "0.001", 1e-4: "1.0E-4", -1e7: "-1.0E7"},
    ),
    (
        text.shortest_decimal,
        "double",
        {2e23: "2.0E23", 1.25e100: "1.25E100", 9999999.0: "9999999.0"},
    ),
]


@pytest.mark.parametrize(
    ("function", "kind", "cases"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_expression_returns_expected_values(evaluate, function, kind, cases):
    assert evaluate(function, kind, cases) == list(cases.values())


def test_shortest_decimal_round_trips_finite_doubles(evaluate):
    rng = random.Random(1)
    values = [
        value
        for (value,) in struct.iter_unpack("d", rng.randbytes(8 * 500))
        if math.isfinite(value)
    ]
    assert [
        float(formatted)
        for formatted in evaluate(text.shortest_decimal, "double", values)
    ] == values


def test_valid_vector_requires_expected_size_and_finite_values(evaluate):
    vectors = [[1.0, 0.0], [1.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0], []]
    results = evaluate(
        lambda vector: numbers.is_valid_vector(vector, 2), "array<double>", vectors
    )
    assert list(map(bool, results)) == [True, False, False, False, False, False]
