"""Streaming jobs: stops and restarts, exactly-once output, late data.

Input files land in a folder in stages; each stage runs the job to the end of
what has landed (availableNow) against the same checkpoint, as a restarted
job would. All feed records are made up for the tests.
"""

import datetime as dt
import math
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelens.operators import cleaning
from farelens.schema import FEED_SCHEMA, QUARANTINE_SCHEMA
from farelens.sources import trip_lines_table
from farelens.streaming import dedup, feed_jobs, ingest
from farelens.streaming.results import read_batches, read_result, write_batch
from farelens.streaming.sources import read_feed_stream
from tests.helpers import assert_same_rows

FEED_ARROW = pa.schema(
    [
        ("feed_offset", pa.int64()), ("received_at", pa.timestamp("us")), ("medallion", pa.string()),
        ("hack_license", pa.string()), ("pickup_datetime", pa.timestamp("us")),
        ("dropoff_datetime", pa.timestamp("us")), ("trip_time_in_secs", pa.int32()),
    ]
    + [(f.name, pa.float64()) for f in FEED_SCHEMA.fields[7:12]]
    + [("payment_type", pa.string())]
    + [(f.name, pa.float64()) for f in FEED_SCHEMA.fields[13:]]
)


def land(folder, name, rows, schema=FEED_ARROW):
    """Write one landed file; later files get later modification times."""
    os.makedirs(folder, exist_ok=True)
    cols = [f.name for f in schema]
    table = pa.Table.from_pylist([dict(zip(cols, r)) for r in rows], schema=schema)
    pq.write_table(table, os.path.join(folder, name))
    time.sleep(1.1)


T0 = dt.datetime(2013, 1, 5, 10, 0, 0)


def trip(offset, medallion="M1", driver="D1", pickup=T0, minutes=10, distance=2.0, payment="CRD",
         fare=9.0, surcharge=0.5, tip=1.0, total=11.0, received=None):
    dropoff = pickup + dt.timedelta(minutes=minutes)
    return (
        offset, received or dropoff + dt.timedelta(seconds=5), medallion, driver, pickup, dropoff, minutes * 60,
        distance, -73.9, 40.7, -73.9, 40.8, payment, fare, surcharge, 0.5, tip, 0.0, total,
    )


def redelivered(row, offset, later_seconds):
    r = list(row)
    r[0] = offset
    r[1] = r[1] + dt.timedelta(seconds=later_seconds)
    return tuple(r)


def test_feed_dedup_across_restarts(spark, workdir):
    land_dir, out, ck = (os.path.join(workdir, x) for x in ("feed", "out", "ck"))
    a = trip(1)
    b = trip(2, medallion=None, distance=float("nan"))
    c = trip(3, driver="D2", tip=None)
    d = trip(7, medallion="m1")
    # The first file holds a redelivery ahead of its first delivery.
    land(land_dir, "f1.parquet", [redelivered(a, 5, 60), a, b, c])
    dedup.run_feed_dedup(spark, land_dir, out, ck, max_files_per_trigger=1).awaitTermination()
    first = dedup.read_first_deliveries(spark, out)
    assert sorted(r.feed_offset for r in first.collect()) == [1, 2, 3]
    land(land_dir, "f2.parquet", [redelivered(b, 6, 30), redelivered(c, 8, 90), d])
    land(land_dir, "f3.parquet", [redelivered(a, 9, 300), redelivered(d, 10, 1)])
    dedup.run_feed_dedup(spark, land_dir, out, ck, max_files_per_trigger=1).awaitTermination()
    got = dedup.read_first_deliveries(spark, out).collect()
    assert sorted(r.feed_offset for r in got) == [1, 2, 3, 7]
    by_offset = {r.feed_offset: r for r in got}
    assert by_offset[2].medallion is None and math.isnan(by_offset[2].trip_distance)
    assert by_offset[3].tip_amount is None


def test_trip_lines_ingest_across_restarts(spark, sf0001, workdir):
    lines = trip_lines_table(spark, sf0001).orderBy("file_name", "line_no").collect()
    land_dir, ck = os.path.join(workdir, "lines"), os.path.join(workdir, "ck")
    trips_dir, quarantine_dir = os.path.join(workdir, "trips"), os.path.join(workdir, "quarantine")
    schema = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("value", pa.string())])
    thirds = [lines[i::3] for i in range(3)]
    land(land_dir, "l1.parquet", [tuple(r) for r in thirds[0]], schema)
    ingest.run_trip_lines_ingest(spark, land_dir, trips_dir, quarantine_dir, ck, 1).awaitTermination()
    land(land_dir, "l2.parquet", [tuple(r) for r in thirds[1]], schema)
    land(land_dir, "l3.parquet", [tuple(r) for r in thirds[2]], schema)
    ingest.run_trip_lines_ingest(spark, land_dir, trips_dir, quarantine_dir, ck, 1).awaitTermination()
    source = trip_lines_table(spark, sf0001)
    got_trips = ingest.read_ingested(spark, trips_dir)
    got_quarantine = ingest.read_ingested(spark, quarantine_dir, QUARANTINE_SCHEMA)
    assert got_trips.count() + got_quarantine.count() == len(lines)
    assert_same_rows(got_trips.collect(), [tuple(r) for r in cleaning.typed_trips(source).collect()])
    assert_same_rows(got_quarantine.collect(), [tuple(r) for r in cleaning.malformed_lines(source).collect()])


def test_running_aggregate_resumes(spark, workdir):
    land_dir, out, ck = (os.path.join(workdir, x) for x in ("feed", "out", "ck"))
    first = [trip(i, payment="CSH" if i % 3 == 0 else "CRD", pickup=T0 + dt.timedelta(hours=i % 4)) for i in range(1, 40)]
    second = [trip(i, payment="csh" if i % 2 else "CSH", pickup=T0 + dt.timedelta(hours=i % 5)) for i in range(40, 90)]
    land(land_dir, "f1.parquet", first)

    def run():
        state = feed_jobs.card_share_state(read_feed_stream(spark, land_dir, 1))
        feed_jobs.run_running_aggregate(state, feed_jobs.card_share_finish, out, ck).awaitTermination()

    run()
    land(land_dir, "f2.parquet", second)
    run()
    got = sorted(tuple(r) for r in read_result(spark, out, spark.createDataFrame([], "pickup_hour int, card_pct double")).collect())
    batch = feed_jobs.card_share_finish(feed_jobs.card_share_state(spark.read.schema(FEED_SCHEMA).parquet(land_dir)))
    assert got == sorted(tuple(r) for r in batch.collect())


def test_watermark_drops_rows_after_window_closed(spark, workdir):
    land_dir, out, ck = (os.path.join(workdir, x) for x in ("feed", "out", "ck"))

    def run():
        feed_jobs.run_watermarked_windows(spark, land_dir, out, ck, lateness="1 hour",
                                          max_files_per_trigger=1).awaitTermination()

    land(land_dir, "f1.parquet", [trip(1, pickup=T0), trip(2, pickup=T0 + dt.timedelta(minutes=70))])
    land(land_dir, "f2.parquet", [trip(3, pickup=T0 + dt.timedelta(hours=6))])
    run()
    closed = {r.window_start: r.n_trips for r in spark.read.parquet(out).collect()}
    assert closed == {T0: 1, T0 + dt.timedelta(hours=1): 1}
    # Made-up late arrival for the 10:00 window, after that window was closed.
    land(land_dir, "f3.parquet", [trip(4, pickup=T0 + dt.timedelta(minutes=5))])
    run()
    got = sorted((r.window_start, r.n_trips) for r in spark.read.parquet(out).collect())
    assert got == [(T0, 1), (T0 + dt.timedelta(hours=1), 1)]


@pytest.mark.parametrize(
    "name",
    ["stream_card_share_by_hour", "stream_payment_share_overall", "stream_tip_quantiles_approx",
     "stream_top_taxis_by_drivers"],
)
def test_empty_feed(spark, workdir, name):
    empty_dir = os.path.join(workdir, "empty_tables")
    land(empty_dir, "trip_feed.parquet", [])
    rows = getattr(feed_jobs, name)(spark, empty_dir).collect()
    if name == "stream_payment_share_overall":
        assert [tuple(r) for r in rows] == [(None, None)]
    elif name == "stream_tip_quantiles_approx":
        assert [tuple(r) for r in rows] == [(0, None, None, None, None)]
    else:
        assert rows == []


def test_stream_tip_quantiles_within_rank_error(spark, sf001):
    got = feed_jobs.stream_tip_quantiles_approx(spark, sf001).collect()[0]
    feed = spark.read.parquet(os.path.join(sf001, "trip_feed.parquet"))
    kept = feed.where(" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in
                                   ("trip_distance", "surcharge", "tip_amount", "total_amount")))
    tips = sorted(r[0] for r in kept.select("tip_amount").collect())
    n = len(tips)
    assert got.n == n
    assert abs(got.mean_tip - sum(tips) / n) < 1e-9
    for p, v in ((0.25, got.q1), (0.5, got.median_tip), (0.75, got.q3)):
        lo = tips.index(v) + 1
        hi = n - tips[::-1].index(v)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_watermarked_windows_over_the_feed(spark, sf001):
    """One micro-batch: every window ending by (latest pickup - 3 hours) is
    closed and complete; later windows are still open."""
    got = {r.window_start: (r.n_trips, r.revenue) for r in
           feed_jobs.stream_pickup_hour_windows_watermarked(spark, sf001).collect()}
    rows = [r for r in spark.read.parquet(os.path.join(sf001, "trip_feed.parquet")).collect()
            if r.pickup_datetime is not None]
    watermark = max(r.pickup_datetime for r in rows) - dt.timedelta(hours=3)
    want = {}
    for r in rows:
        start = r.pickup_datetime.replace(minute=0, second=0, microsecond=0)
        if start + dt.timedelta(hours=1) <= watermark:
            n, rev = want.get(start, (0, 0.0))
            ok = r.total_amount is not None and not math.isnan(r.total_amount)
            want[start] = (n + 1, rev + (r.total_amount if ok else 0.0))
    assert set(got) == set(want)
    for k, (n, rev) in want.items():
        assert got[k][0] == n and math.isclose(got[k][1], rev, rel_tol=1e-9, abs_tol=1e-9)


def test_batch_tables_read_one_committed_copy(spark, workdir):
    table = os.path.join(workdir, "table")
    schema = "k string, v long"
    first = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    again = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    write_batch(first, table, 0, "run1")
    write_batch(again, table, 0, "run2")  # a replay of batch 0 after a restart
    write_batch(spark.createDataFrame([("c", 3)], schema), table, 1, "run2")
    # A write that never committed (no marker) is not read.
    spark.createDataFrame([("zzz", 9)], schema).write.parquet(os.path.join(table, "batch=2", "run=run3"))
    rows = sorted(tuple(r) for r in read_batches(spark, table, first.schema).collect())
    assert rows == [("a", 1), ("b", 2), ("c", 3)]
    latest = sorted(tuple(r) for r in read_result(spark, table, first.limit(0)).collect())
    assert latest == [("c", 3)]
    assert read_batches(spark, os.path.join(workdir, "missing"), first.schema).collect() == []


def test_running_top_taxis_resumes(spark, workdir):
    land_dir, out, ck = (os.path.join(workdir, x) for x in ("feed", "out", "ck"))
    # Made-up trips: taxi M<i % 4> driven by driver D<i % 7>, with repeats across files.
    first = [trip(i, medallion=f"M{i % 4}", driver=f"D{i % 7}") for i in range(1, 30)]
    second = [trip(i, medallion=f"M{i % 5}", driver=f"D{i % 11}") for i in range(30, 80)]

    def run():
        state = feed_jobs.top_taxis_state(read_feed_stream(spark, land_dir, 1))
        feed_jobs.run_running_aggregate(state, feed_jobs.top_taxis_finish, out, ck).awaitTermination()

    land(land_dir, "f1.parquet", first)
    run()
    land(land_dir, "f2.parquet", second)
    run()
    empty = spark.createDataFrame([], "medallion string, n_drivers bigint")
    got = sorted(tuple(r) for r in read_result(spark, out, empty).collect())
    pairs = {(r[2], r[3]) for r in first + second}
    want = {}
    for m, d in pairs:
        want[m] = want.get(m, 0) + 1
    assert got == sorted(want.items())


def test_only_a_missing_table_counts_as_empty(spark, workdir):
    empty = spark.createDataFrame([], "k string, v long")
    assert read_result(spark, os.path.join(workdir, "none"), empty).count() == 0
    table = os.path.join(workdir, "table")
    write_batch(spark.createDataFrame([("a", "not a number")], "k string, v string"), table, 0, "run1")
    with pytest.raises(Exception):
        read_result(spark, table, empty).collect()
