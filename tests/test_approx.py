"""Estimated results checked against exact brute-force answers."""

import pytest
from pyspark.sql import functions as F

from farelens.operators import cleaning
from farelens.plans import trip_queries as tq
from farelens.sources import trip_lines_table


@pytest.fixture(scope="module")
def parsed(spark, sf001):
    return cleaning.parsed_trips(cleaning.typed_trips(trip_lines_table(spark, sf001))).cache()


def rank_ok(sorted_values, value, p, n, tol=0.01):
    """Some 1-based rank of `value` lies within tol * n of p * n."""
    lo = next(i for i, v in enumerate(sorted_values) if v == value) + 1
    hi = len(sorted_values) - next(i for i, v in enumerate(reversed(sorted_values)) if v == value)
    return lo - tol * n <= p * n <= hi + tol * n


def test_total_quartiles_approx(spark, sf001, parsed):
    values = sorted(r[0] for r in parsed.select("total_amount").collect())
    q = tq.total_quartiles_approx(spark, sf001).collect()[0]
    n = len(values)
    for p, v in ((0.25, q.q1), (0.5, q.median), (0.75, q.q3)):
        assert rank_ok(values, v, p, n)
    assert q.q1 <= q.median <= q.q3


def test_approx_tip_deciles(spark, sf001, parsed):
    values = sorted(r[0] for r in parsed.select("tip_amount").collect())
    got = tq.approx_tip_deciles(spark, sf001).orderBy("p").collect()
    assert [round(r.p, 1) for r in got] == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in got:
        assert rank_ok(values, r.tip_amount, r.p, len(values))
    tips = [r.tip_amount for r in got]
    assert tips == sorted(tips)


def test_approx_drivers_per_taxi(spark, sf001):
    exact = {r.medallion: r.n_drivers for r in tq.drivers_per_taxi(spark, sf001).collect()}
    est = {r.medallion: r.n_drivers_est for r in tq.approx_drivers_per_taxi(spark, sf001).collect()}
    assert set(exact) == set(est)
    for m, c in exact.items():
        assert abs(est[m] - c) <= max(1 if c <= 10 else 0, 0.1 * c)


def test_approx_top_taxis(spark, sf001):
    exact = {r.medallion: r.n_drivers for r in tq.drivers_per_taxi(spark, sf001).collect()}
    c10 = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    got = tq.approx_top_taxis_by_drivers(spark, sf001).collect()
    assert len(got) == min(10, len(exact)) and len({r.medallion for r in got}) == len(got)
    for r in got:
        c = exact[r.medallion]
        assert c >= 0.9 * c10
        assert abs(r.n_drivers_est - c) <= max(1 if c <= 10 else 0, 0.1 * c)


def test_approx_distinct_keys(spark, sf001):
    trips = cleaning.typed_trips(trip_lines_table(spark, sf001))
    exact = trips.agg(F.count_distinct("medallion"), F.count_distinct("hack_license")).collect()[0]
    got = tq.approx_distinct_keys(spark, sf001).collect()[0]
    for e, g in zip(exact, got):
        assert abs(g - e) <= (1 if e <= 20 else 0.05 * e)


def test_approx_outliers_are_valid(spark, sf001, parsed):
    """The sketch-quartile outliers are right for some a, b of allowed rank."""
    values = sorted(r[0] for r in parsed.select("total_amount").collect())
    n = len(values)
    got = [r[0] for r in tq.top_total_outliers_approx(spark, sf001).collect()]
    candidates_a = [v for v in set(values) if rank_ok(values, v, 0.25, n)]
    candidates_b = [v for v in set(values) if rank_ok(values, v, 0.75, n)]
    ok = False
    for a in candidates_a:
        for b in candidates_b:
            lo, hi = a - 1.5 * (b - a), b + 1.5 * (b - a)
            expect = sorted((v for v in values if v < lo or v > hi), reverse=True)[:10]
            if expect == got:
                ok = True
                break
        if ok:
            break
    assert ok

