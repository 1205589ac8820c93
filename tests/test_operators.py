"""The building-block operators on the golden lines."""

import pytest

from farelens.operators import aggregates as agg
from farelens.operators import cleaning, rates, stats
from tests.golden import GOLDEN_LINES, lines_frame


@pytest.fixture(scope="module")
def trips(spark):
    return cleaning.typed_trips(lines_frame(spark, GOLDEN_LINES))


def by_line(df, col):
    return {r.line_no: r[col] for r in df.collect()}


def test_per_trip_projections(trips):
    minute = by_line(rates.with_per_minute(trips), "per_minute")
    assert minute[1] == pytest.approx(1.0) and minute[6] == pytest.approx(2.0) and len(minute) == 11
    mile = by_line(rates.with_per_mile(trips), "per_mile")
    assert 8 not in mile and mile[10] == pytest.approx(-5.0)
    ratio = by_line(rates.with_surcharge_per_mile(trips), "surcharge_per_mile")
    assert ratio[7] == pytest.approx(1.0) and ratio[8] is None
    cash = by_line(rates.with_is_cash(trips), "is_cash")
    assert cash[1] is True and cash[5] is False and cash[2] is False
    hours = by_line(rates.with_pickup_hour(trips), "pickup_hour")
    assert hours[1] == 7 and 9 not in hours


def test_keyed_metrics(trips):
    paid = cleaning.paid_trips(trips)
    pairs = sorted(tuple(r) for r in agg.taxi_driver_pairs(paid).collect())
    assert pairs == [("M1", "D1"), ("M1", "D2"), ("M1", "D3"), ("M2", "D1"), ("M2", "D3"), ("M3", "D5")]
    assert {r.hack_license: r.n_taxis for r in agg.taxis_per_driver(paid).collect()} == {"D1": 2, "D2": 1, "D3": 2, "D5": 1}
    minute = {r.hack_license: (r.n_trips, r.sum_per_minute) for r in agg.driver_per_minute(paid).collect()}
    assert minute["D1"][0] == 3 and minute["D1"][1] == pytest.approx(5.0)
    means = {r.hack_license: r.mean_per_mile for r in agg.driver_per_mile(cleaning.parsed_trips(trips)).collect()}
    assert means["D1"] == pytest.approx(35 / 3)
    with pytest.raises(ValueError):
        agg.driver_per_minute_score(paid, "median")


def test_statistics(trips):
    parsed = cleaning.parsed_trips(trips)
    assert stats.column_mean(parsed, "tip_amount").collect()[0][0] == pytest.approx(4.9)
    q = stats.exact_quartiles(parsed, "tip_amount").collect()[0]
    assert (q.q1, q.median, q.q3) == (0.0, 1.0, 2.0)
    fences = stats.iqr_fences(parsed, "total_amount", exact=True).collect()[0]
    assert (fences.lower_fence, fences.upper_fence) == (-5.0, 35.0)
    est = stats.approx_quartiles(parsed, "total_amount").collect()[0]
    assert est.q1 <= est.median <= est.q3
    named = stats.approx_quantiles(parsed, "total_amount", [0.5])
    assert named.columns == ["q_0_5"]
    top = stats.top_k(agg.trips_per_taxi(cleaning.paid_trips(trips)), "n_trips", 2, ["medallion"]).collect()
    assert [tuple(r) for r in top] == [("M1", 4), ("M2", 2)]
