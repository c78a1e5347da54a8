import csv
import io
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from reeltally.functions.calendar import (
    MIN_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS,
    epoch_to_date,
    epoch_to_timestamp,
)
from reeltally.functions.numbers import parse_as, percentage, ratio_half_up
from reeltally.functions.text import parse_genres, release_year, title_key
from reeltally.model import DOUBLE, LONG
from reeltally.sources.csv import split_lines
from tests.support import epoch, make_df


def evaluate_expression(spark, dtype, expression, values):
    """Evaluate an expression on column `x` and return a dict of input values to results."""
    result = make_df(spark, f"x {dtype}", [(value,) for value in values]).select(
        "x", expression
    )
    return dict(map(tuple, result.collect()))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_as_long_accepts_only_signed_64_bit_integers(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    valid = {
        "7": 7,
        " +007 ": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "1.0",
        "1e3",
        "1 2",
        "\t1",
        "1\n",
        "1L",
        "+",
        " ",
        "\u0661",
        str(2**63),
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        evaluate_expression(spark, "string", parse_as("x", LONG), expected) == expected
    )


def test_parse_as_double_accepts_only_decimal_numbers_or_nan(spark):
    valid = {
        "4": "4.0",
        " 4.50 ": "4.5",
        ".5": "0.5",
        "5.": "5.0",
        "-1E+1": "-10.0",
        " NaN": "NaN",
    }
    invalid = [
        "4f",
        "4d",
        "0x1p2",
        "3,5",
        ".",
        "e1",
        "4.0 stars",
        "\t4",
        "nan",
        "Infinity",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        evaluate_expression(
            spark, "string", parse_as("x", DOUBLE).cast("string"), expected
        )
        == expected
    )


def test_epoch_to_date_returns_null_outside_supported_range(spark):
    expected = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        MIN_EPOCH_SECONDS: date.min,
        MAX_EPOCH_SECONDS: date.max,
        **dict.fromkeys(
            [MIN_EPOCH_SECONDS - 1, MAX_EPOCH_SECONDS + 1, 2**63 - 1, None]
        ),
    }
    assert evaluate_expression(spark, "long", epoch_to_date("x"), expected) == expected


def test_epoch_to_date_handles_dst_transitions(spark):
    expected = {
        epoch("2023-10-28 21:59:59"): date(2023, 10, 28),
        epoch("2023-10-28 22:00:00"): date(2023, 10, 29),
        epoch("2023-10-29 22:59:59"): date(2023, 10, 29),
        epoch("2023-10-29 23:00:00"): date(2023, 10, 30),
        MIN_EPOCH_SECONDS - 1: date.min,
        MAX_EPOCH_SECONDS: None,
    }
    assert (
        evaluate_expression(
            spark, "long", epoch_to_date("x", "Europe/Warsaw"), expected
        )
        == expected
    )


def test_epoch_to_timestamp_round_trips_in_ambiguous_dst_hour(spark, settings):
    settings({"spark.sql.session.timeZone": "Europe/Warsaw"})
    expected = {1698539400: 1698539400, 1698543000: 1698543000}
    assert (
        evaluate_expression(
            spark, "long", F.unix_seconds(epoch_to_timestamp("x")), expected
        )
        == expected
    )


def test_ratio_half_up_matches_decimal_rounding(spark):
    counts = (16, 32, 160, 400, 800, 2_000, 4_000)
    cases = [
        (Decimal(3 * n) + Decimal(step) / 20, n) for n in counts for step in range(400)
    ]
    totals = make_df(
        spark, "total double, n long", [(float(total), n) for total, n in cases]
    )
    exact = [
        float((total / n).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        for total, n in cases
    ]
    assert [
        mean for (mean,) in totals.select(ratio_half_up("total", "n", 4)).collect()
    ] == exact


def test_percentage_is_null_for_zero_denominator(spark):
    assert evaluate_expression(spark, "long", percentage(F.lit(10), "x"), [0, 11]) == {
        0: None,
        11: 90.909091,
    }


def test_split_lines_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a," \\é', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(2_000)
    ]
    buffer = io.StringIO()
    for record in records:
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting).writerow(record)
    lines = make_df(
        spark, "csv_line string", [(line,) for line in buffer.getvalue().splitlines()]
    )
    parsed = split_lines(lines, ["a", "b", "c"]).drop("csv_line").collect()
    assert list(map(list, parsed)) == [
        [field or None for field in record] for record in records
    ]


def test_genres_are_normalized_and_deduplicated(spark):
    expected = {" Drama |drama||War": ["drama", "war"], "": [], None: None}
    assert evaluate_expression(spark, "string", parse_genres("x"), expected) == expected


def test_title_keys_ignore_only_case_and_spacing(spark):
    expected = {"  ÉL  Mar (1999) ": "él mar (1999)", "a\tb": "a\tb", "  ": None}
    assert evaluate_expression(spark, "string", title_key("x"), expected) == expected


def test_release_year_is_extracted_only_from_title_suffix(spark):
    non_matching = ["A (1999) cut", "A (1999-2001)", "A (999)", "A (1999)\n", None]
    expected = {"A (1980) (1999)  ": 1999} | dict.fromkeys(non_matching)
    assert evaluate_expression(spark, "string", release_year("x"), expected) == expected
