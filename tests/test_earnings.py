"""Fleet-planning queries on a few hand-checked trips, all made up for the tests."""

import datetime as dt
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelens.functions import parse_number, pickup_date
from farelens.operators.shifts import driver_shifts
from farelens.plans import archive, earnings_queries
from tests.golden import GOLDEN_LINES, lines_frame, trip_line


@pytest.fixture()
def tables(spark, workdir):
    lines_frame(spark, GOLDEN_LINES).write.parquet(f"{workdir}/trip_lines.parquet")
    return workdir


def test_daily_revenue(spark, tables):
    day = dt.date(2013, 1, 1)
    assert {tuple(r) for r in earnings_queries.taxi_daily_revenue(spark, tables).collect()} == {
        ("M1", day, 4, 65.0), ("M2", day, 2, 220.0), ("M3", None, 1, 10.0)}


def test_best_hour_of_a_tuesday(spark, tables):
    row, = earnings_queries.best_hour_by_weekday(spark, tables).collect()
    assert tuple(row) == (2, 23, pytest.approx((0.5 / 0.5) / 1))


def test_tariff_of_exact_fares(spark, workdir):
    trips = [trip_line(trip_distance=str(d), trip_time_in_secs=str(60 * m), fare_amount=str(2.5 + 2 * d + 0.5 * m))
             for d, m in ((1, 5), (2, 7), (4, 8), (9, 30))]
    lines_frame(spark, trips).write.parquet(f"{workdir}/trip_lines.parquet")
    row = earnings_queries.fare_tariff_fit(spark, workdir).first()
    assert tuple(row) == (4, *(pytest.approx(x, abs=1e-6) for x in (2.5, 2, 0.5, 0)))


def test_tariff_matches_least_squares(spark, sf001):
    paid = earnings_queries.cleaning.paid_trips(earnings_queries._trips(spark, sf001)).select(
        F.lit(1.0), "trip_distance", F.expr("trip_time_in_secs / 60"), "fare_amount").toPandas().to_numpy()
    best, rest, _, _ = np.linalg.lstsq(paid[:, :3], paid[:, 3])
    row = earnings_queries.fare_tariff_fit(spark, sf001).first()
    assert tuple(row) == (len(paid), *map(pytest.approx, best), pytest.approx((rest[0] / len(paid)) ** 0.5))


def test_no_tariff_without_enough_trips(spark, workdir):
    for name, lines in (("two", [trip_line(), trip_line(trip_distance="5")]), ("none", ["x"])):
        lines_frame(spark, lines).write.parquet(f"{workdir}/{name}/trip_lines.parquet")
        assert tuple(earnings_queries.fare_tariff_fit(spark, f"{workdir}/{name}").first())[1:] == (None,) * 4


def test_shifts_join_over_hours_and_long_trips(spark):
    at = lambda h, m=0: dt.datetime(2013, 1, 1) + dt.timedelta(hours=h, minutes=m)
    rows = [("D", at(1), at(7), 60.0), ("D", at(1, 30), at(1, 40), 5.0), ("D", at(10, 50), at(11), 15.0),
            ("D", at(15), at(15, 30), 9.0), ("D", at(19, 31), at(20, 31), 7.0), ("E", at(2), at(3), 1.0)]
    trips = spark.createDataFrame(rows, "hack_license string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, total_amount double")
    found = sorted(tuple(r) for r in driver_shifts(trips).collect())
    assert found == [("D", at(1), at(15, 30), 4, 89.0, pytest.approx(89 / 14.5)), ("D", at(19, 31), at(20, 31), 1, 7.0, 7.0),
                     ("E", at(2), at(3), 1, 1.0, 1.0)]


def test_archive_takes_each_line_once(spark, workdir):
    first, second = lines_frame(spark, GOLDEN_LINES[:5], "a"), lines_frame(spark, GOLDEN_LINES[3:], "b")
    for lines in (first.limit(3), first.union(first), second, first):
        archive.load_trip_archive(lines, f"{workdir}/archive")
    found = archive.read_trip_archive(spark, f"{workdir}/archive")
    assert found.columns == archive.ARCHIVE_SCHEMA.names
    assert found.select("file_name", "line_no").distinct().count() == found.count() == 5 + 8
    assert found.where("pickup_date IS NULL").count() == 1


def test_dates_and_long_numbers(spark):
    texts = {"2013-02-28 25:00": dt.date(2013, 2, 28), "2013-02-28T1": dt.date(2013, 2, 28), "2013-02-28": dt.date(2013, 2, 28),
             "2013-02-29 1": None, "2013-02-28x": None, "2013-02-28\n": None, "0000-01-01": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", pickup_date("t").alias("d")).collect()
    assert {r.t: r.d for r in rows} == texts
    start = time.time()
    long_field = spark.range(1).select(F.concat(F.repeat(F.lit("7"), 20_000), F.lit("x")).alias("t"))
    assert long_field.select(parse_number("t")).first()[0] is None
    assert time.time() - start < 5
