"""Queries without reference SQL, checked against plain-Python brute force
over the same rows, and properties every question must keep."""

import math
import random
import re

import pytest

from farelens.plans import feed_queries, questions, reports, trip_queries
from farelens.operators import cleaning
from farelens.schema import NUMERIC_FIELDS, TRIP_FIELDS
from farelens.sources import trip_feed_table, trip_lines_table
from tests.golden import GOLDEN_LINES, lines_frame

_NUMBER = re.compile(r"[ \t\n\x0b\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*")


def is_number(text):
    return bool(_NUMBER.fullmatch(text)) and math.isfinite(float(text))


def test_numeric_field_defects(spark, sf0001):
    values = [r.value for r in trip_lines_table(spark, sf0001).select("value").collect()]
    want = {f: [0, 0] for f in NUMERIC_FIELDS}
    for v in values:
        fields = v.split(",")
        if len(fields) != 17:
            continue
        for name in NUMERIC_FIELDS:
            piece = fields[TRIP_FIELDS.index(name)]
            if piece == "":
                want[name][0] += 1
            elif not is_number(piece):
                want[name][1] += 1
    got = {r.field: [r.n_empty, r.n_not_number] for r in trip_queries.numeric_field_defects(spark, sf0001).collect()}
    assert got == want


def test_feed_quality_profile(spark, sf001):
    rows = trip_feed_table(spark, sf001).collect()
    got = {r.column_name: tuple(r)[1:] for r in feed_queries.feed_quality_profile(spark, sf001).collect()}
    assert list(got) == TRIP_FIELDS
    for name in TRIP_FIELDS:
        vals = [r[name] for r in rows]
        nums = [v for v in vals if isinstance(v, (int, float)) and not isinstance(v, bool)]
        want = (
            sum(v is None for v in vals),
            sum(isinstance(v, float) and math.isnan(v) for v in vals),
            sum(v < 0 for v in nums if not (isinstance(v, float) and math.isnan(v))),
            sum(v == 0 for v in nums),
            sum(v == "" for v in vals),
        )
        assert got[name] == want, name


def test_report_line_queries(spark, sf001):
    top = trip_queries.top_taxis_by_drivers(spark, sf001).collect()
    lines = sorted(tuple(r) for r in reports.top_taxis_report_lines(spark, sf001).collect())
    assert lines == [(i + 1, f"({r.medallion!r}, {r.n_drivers})") for i, r in enumerate(top)]

    hourly = {r.pickup_hour: r.card_pct for r in trip_queries.card_share_by_hour(spark, sf001).collect()}
    got = {r.pickup_hour: r.value for r in reports.hourly_card_share_report_lines(spark, sf001).collect()}
    assert got == {h: f"({h}, {p!r})" for h, p in hourly.items()}

    s = trip_queries.tip_summary(spark, sf001).collect()[0]
    got = sorted(tuple(r) for r in reports.tip_summary_report_lines(spark, sf001).collect())
    assert got == [(1, f"Mean Tip: {s.mean_tip!r}"), (2, f"Median Tip: {s.median_tip!r}"),
                   (3, f"Q1: {s.q1!r}"), (4, f"Q3: {s.q3!r}")]

    top = [r[0] for r in trip_queries.top_total_outliers_exact(spark, sf001).collect()]
    assert reports.outlier_report_line(spark, sf001).collect()[0].value == f"Top 10 Outliers: {top!r}"


QUESTIONS = [
    lambda t: questions.top_taxis_by_drivers(t),
    lambda t: questions.top_drivers_per_minute(t, agg_name="sum"),
    lambda t: questions.top_drivers_per_minute(t, agg_name="mean"),
    lambda t: questions.best_hour(t),
    lambda t: questions.card_share_hourly(t),
    lambda t: questions.payment_share(t),
    lambda t: questions.top_drivers_per_mile(t, agg_name="mean"),
    lambda t: questions.top_drivers_per_mile(t, agg_name="halving"),
    lambda t: questions.tip_summary(t),
    lambda t: questions.top_outliers(t, exact=True),
]


def rounded(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("i", range(len(QUESTIONS)))
def test_order_and_malformed_lines_do_not_matter(spark, i):
    rnd = random.Random(i)
    base = cleaning.typed_trips(lines_frame(spark, GOLDEN_LINES))
    # Made-up junk: wrong field counts, blank lines and a quoted comma.
    junk = ["", "x" * 3000, ",".join(["1"] * 16), ",".join(["1"] * 18), '"a,b",' + GOLDEN_LINES[0]]
    shuffled = GOLDEN_LINES + junk
    rnd.shuffle(shuffled)
    other = cleaning.typed_trips(lines_frame(spark, shuffled).repartition(5))
    assert rounded(QUESTIONS[i](base).collect()) == rounded(QUESTIONS[i](other).collect())


def test_empty_input(spark):
    empty = cleaning.typed_trips(lines_frame(spark, []))
    assert questions.top_taxis_by_drivers(empty).collect() == []
    assert [tuple(r) for r in questions.payment_share(empty).collect()] == [(None, None)]
    assert [tuple(r) for r in questions.tip_summary(empty).collect()] == [(None, None, None, None)]
    assert questions.top_outliers(empty, exact=True).collect() == []
    assert questions.top_drivers_per_mile(empty, agg_name="halving").collect() == []
