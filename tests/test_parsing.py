"""Edge cases of the number, hour, cash and rounding rules."""

import pytest
from pyspark.sql import functions as F

from farelens.functions import field_count, is_cash, parse_number, pickup_hour, round_half_even_2
from farelens.operators import cleaning
from tests.golden import lines_frame, trip_line


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1", 1.0), ("+1", 1.0), ("-2.5", -2.5), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0),
        ("  7.25  ", 7.25), ("12.50\r", 12.5), ("2.5e0", 2.5), ("1E-2", 0.01),
        ("", None), (" ", None), ("abc", None), ("nan", None), ("NaN", None), ("inf", None),
        ("-inf", None), ("1e999", None), ("1_000", None), ("1.5d", None), ("1.5f", None),
        ("0x1p3", None), ("NULL", None), ("-", None), ("١٢", None), ("1.2.3", None),
        (None, None),
    ],
)
def test_number_rule(spark, text, expected):
    assert one_column(spark, [text], parse_number) == [expected]


@pytest.mark.parametrize(
    "stamp, hour",
    [
        ("2013-01-01 07:05:00", 7), ("2013-01-01 25:00:00", 25), ("junk 7", 7),
        ("01/05/2013 14:30", 14), ("2013-01-01 +7:00", 7), ("2013-01-01 -0:00", 0),
        ("2013-01-01T07:05:00", None), ("2013-01-01", None), ("x -3:00", None),
        ("2013-01-01  07:05:00", None), ("x 7.5:00", None), ("", None),
        ("x 99999999999:00", None), (None, None),
    ],
)
def test_pickup_hour_rule(spark, stamp, hour):
    assert one_column(spark, [stamp], pickup_hour) == [hour]


def test_cash_is_exact_text(spark):
    got = one_column(spark, ["CSH", "csh", "CSH ", " CSH", "", "CRD", "UNK", None], is_cash)
    assert got == [True, False, False, False, False, False, False, False]


def test_field_count(spark):
    got = one_column(spark, ["", "a", "a,b", ",", '"a,b",c'], field_count)
    assert got == [1, 1, 2, 2, 3]


def test_rounding_matches_python(spark):
    # Exact binary values decide, halves go to even, as Python's round().
    values = [3 / 32 * 100, (1 - 7 / 4000) * 100, 100 - 3 / 32 * 100, 2.675, 1.005, 0.125, 33.333333, 0.0]
    got = one_column(spark, values, round_half_even_2, "double")
    assert got == [round(v, 2) for v in values]
    assert got[0] == 9.38 and got[1] == 99.83


def test_bulk_rounding_matches_python(spark):
    pairs = [(c, n) for n in range(1, 400) for c in range(0, n + 1, 7)]
    df = spark.createDataFrame(pairs, "c long, n long")
    got = df.select("c", "n", round_half_even_2((F.lit(1.0) - F.col("c") / F.col("n")) * 100).alias("r")).collect()
    for c, n, r in got:
        assert r == round((1 - c / n) * 100, 2)


def test_text_fields_verbatim(spark):
    line = trip_line(medallion=" m1 ", hack_license="", payment_type="CSH ")
    trips = cleaning.typed_trips(lines_frame(spark, [line]))
    r = trips.collect()[0]
    assert (r.medallion, r.hack_license, r.payment_type) == (" m1 ", "", "CSH ")


def test_shape_rules(spark):
    lines = [
        "",
        ",".join(["medallion", "hack_license", "pickup_datetime", "dropoff_datetime", "trip_time_in_secs",
                  "trip_distance", "a", "b", "c", "d", "payment_type", "fare_amount", "surcharge", "mta_tax",
                  "tip_amount", "tolls_amount", "total_amount"]),
        trip_line(medallion='"a,b"'),
        trip_line(),
    ]
    frame = lines_frame(spark, lines)
    trips = cleaning.typed_trips(frame)
    assert trips.count() == 2  # the header and the good line
    assert cleaning.parsed_trips(trips).count() == 1
    quarantine = sorted((r.line_no, r.n_fields) for r in cleaning.malformed_lines(frame).collect())
    assert quarantine == [(1, 1), (3, 18)]


@pytest.mark.parametrize(
    "overrides, paid, moving, parsed",
    [
        ({}, True, True, True),
        ({"trip_time_in_secs": "x"}, False, True, True),
        ({"total_amount": "x"}, False, True, False),
        ({"trip_time_in_secs": "60"}, False, True, True),
        ({"trip_distance": "0"}, False, False, True),
        ({"surcharge": "-0.5"}, True, False, True),
        ({"tip_amount": ""}, True, True, False),
        ({"trip_distance": "nan"}, False, False, False),
        ({"pickup_datetime": "junk"}, True, True, True),
    ],
)
def test_cleaning_rules(spark, overrides, paid, moving, parsed):
    trips = cleaning.typed_trips(lines_frame(spark, [trip_line(**overrides)]))
    assert cleaning.paid_trips(trips).count() == int(paid)
    assert cleaning.moving_trips(trips).count() == int(moving)
    assert cleaning.parsed_trips(trips).count() == int(parsed)
