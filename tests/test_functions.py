"""Test column expressions against reference results computed in Python."""

import csv
import io
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tractwise.functions import delimited, geo, numbers, statistics, text


def evaluate(spark, expression, values, data_type="string") -> list:
    """Evaluate the expression for each input value, provided as column ``x``."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_parse_integer_accepts_only_signed_ascii_digits_with_optional_spaces(spark):
    valid = {
        "3": 3,
        " 03 ": 3,
        "+7": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        "0" * 30 + "1": 1,
    }
    invalid = [
        None,
        "",
        " ",
        "3.0",
        "1e3",
        "1,000",
        "\t3",
        "3\n",
        "٣",
        "- 3",
        "0x1F",
        str(2**63),
    ]
    invalid += ["3\x7f", "3\x003", "1 1", "1_1", "1٣1", "1-1"]
    parsed = evaluate(spark, numbers.parse_integer("x"), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_decimal_accepts_only_finite_decimal_or_scientific_notation(spark):
    valid = {
        "255000.0": 255000,
        "1.2345E7": 12345000,
        " +.5 ": 0.5,
        "5.": 5,
        "-1e-2": -0.01,
    }
    valid |= {"1.7e308": 1.7e308, "5e-324": 5e-324, "0": 0}
    invalid = [
        None,
        "",
        ".",
        "Exempt",
        "250,000",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
        "1e",
    ]
    invalid += ["-1e999", "1\t", "1 1", "1_1", "1d1", "1.1.1", "1x1p3", "1٣1"]
    parsed = evaluate(spark, numbers.parse_decimal("x"), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_round_fraction_rounds_half_up(spark):
    numerators = range(1, 2000, 2)
    rounded = evaluate(
        spark, numbers.round_fraction(F.col("x"), F.lit(2000), 3), numerators, "bigint"
    )
    assert rounded == [(numerator + 1) // 2 / 1000 for numerator in numerators]


def test_split_cells_round_trips_csv_writer_output(spark):
    rng = random.Random(0)
    records = [
        [
            "".join(rng.choices('a ,"\\é🏠', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(1000)
    ]
    records.append(['long "quoted", cell ' * 5000, "x"])
    lines = []
    for record in records:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(record)
        lines.append(buffer.getvalue()[:-1])
    assert evaluate(spark, delimited.split_cells("x"), lines) == records


def test_split_cells_keeps_literal_quote_and_returns_empty_for_malformed_quoting(spark):
    lines = ['5" pipe,b', 'a,"cut off', 'a,"b"c,d']
    assert evaluate(spark, delimited.split_cells("x"), lines) == [
        ['5" pipe', "b"],
        [],
        [],
    ]


def test_parse_header_normalizes_quotes_whitespace_and_hyphens(spark):
    headers = ["a, b-1  ,c\r", '"a"," b-1 ","c"', ' "a" , "b-1","c"  \r']
    assert (
        evaluate(spark, delimited.parse_header("x"), headers) == [["a", "b_1", "c"]] * 3
    )


def test_null_if_marker_requires_exact_match(spark):
    cells = ["NA", "", "na", "N/A", " NA", "Exempt"]
    assert evaluate(spark, text.null_if_marker("x"), cells) == [None, None, *cells[2:]]


def test_normalize_tract_id_truncates_but_zero_pad_does_not(spark):
    ids = ["1073000100", "123456789012"]
    assert evaluate(spark, text.normalize_tract_id("x"), ids) == [
        "01073000100",
        "12345678901",
    ]
    assert evaluate(spark, text.zero_pad("x", 11), ids) == [
        "01073000100",
        "123456789012",
    ]


@pytest.mark.parametrize(
    "key", [lambda *cols: text.fingerprint(F.array(*cols)), text.safe_partition_value]
)
def test_keys_distinguish_nulls_empty_strings_case_and_field_boundaries(spark, key):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("A", ""),
        ("a", "null"),
        ("a/", ""),
    ]
    keys_df = make_df(spark, "a string, b string", pairs).select(
        F.lower(F.hex(key("a", "b")))
    )
    assert keys_df.distinct().count() == len(pairs)


def test_distance_across_antimeridian(spark):
    distance = geo.distance_km(F.lit(0.0), F.lit(179.5), F.lit(0.0), "x")
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    actual = evaluate(spark, distance, [179.5, -179.5, -0.5], "double")
    assert actual == pytest.approx([0, km_per_degree, 180 * km_per_degree])


def test_log_gamma(spark):
    values = np.geomspace(1e-9, 1e12, 200).tolist()
    actual = evaluate(spark, statistics.log_gamma("x"), values, "double")
    assert actual == pytest.approx(
        [math.lgamma(value) for value in values], rel=1e-12, abs=1e-8
    )
