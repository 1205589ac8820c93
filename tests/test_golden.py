"""The seven questions on the hand-checked golden lines."""

import pytest

from farelens.operators import cleaning
from farelens.plans import questions
from tests.golden import GOLDEN_LINES, lines_frame


@pytest.fixture(scope="module")
def trips(spark):
    return cleaning.typed_trips(lines_frame(spark, GOLDEN_LINES))


def rows(df):
    return [tuple(r) for r in df.collect()]


def approx_rows(df, digits=6):
    return [tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_rule_sizes(trips):
    assert trips.count() == 11
    assert cleaning.paid_trips(trips).count() == 7
    assert cleaning.moving_trips(trips).count() == 8
    assert cleaning.parsed_trips(trips).count() == 10


def test_top_taxis(trips):
    assert rows(questions.top_taxis_by_drivers(trips)) == [("M1", 3), ("M2", 2), ("M3", 1)]


def test_top_drivers_per_minute(trips):
    assert approx_rows(questions.top_drivers_per_minute(trips, agg_name="sum")) == [
        ("D1", 5.0), ("D2", 3.0), ("D3", 3.0), ("D5", 1.0)
    ]
    assert approx_rows(questions.top_drivers_per_minute(trips, agg_name="mean")) == [
        ("D2", 3.0), ("D1", 1.666667), ("D3", 1.5), ("D5", 1.0)
    ]


def test_best_hour(trips):
    assert approx_rows(questions.best_hour(trips)) == [(23, 1.0)]


def test_card_share(trips):
    got = sorted(rows(questions.card_share_hourly(trips)))
    assert got == [(7, 50.0), (8, 50.0), (20, 100.0), (23, 33.33)]
    assert rows(questions.payment_share(trips)) == [(40.0, 60.0)]


def test_top_drivers_per_mile(trips):
    expected_mean = [("D2", 15.0), ("D1", 11.666667), ("D4", 8.0), ("D3", 7.5), ("D5", 5.0), ("D6", -5.0)]
    expected_halving = [("D2", 15.0), ("D1", 13.75), ("D4", 8.0), ("D3", 7.5), ("D5", 5.0), ("D6", -5.0)]
    assert approx_rows(questions.top_drivers_per_mile(trips, agg_name="mean")) == expected_mean
    assert approx_rows(questions.top_drivers_per_mile(trips, agg_name="halving")) == expected_halving


def test_tip_stats(trips):
    assert approx_rows(questions.tip_summary(trips)) == [(4.9, 1.0, 0.0, 2.0)]


def test_outliers(trips):
    assert rows(questions.top_outliers(trips, "total_amount", exact=True)) == [(200.0,), (-10.0,)]
    assert rows(questions.top_outliers(trips, "tip_amount", exact=True)) == [(40.0,)]
    sides = sorted(rows(questions.outliers(trips, "total_amount").select("line_no", "side")))
    assert sides == [(6, "high"), (10, "low")]


def test_unknown_question_variant_rejected(trips):
    with pytest.raises(ValueError):
        questions.top_drivers_per_mile(trips, agg_name="median")
