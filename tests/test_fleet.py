"""Fleet queries against plain Python versions. All trips are made up for the tests."""

import collections
import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from farelens.operators import components, groups, occupancy
from farelens.plans import fleet_queries, reconciliation, tip_summaries, trip_queries
from farelens.schema import TRIP_FIELDS
from tests.golden import lines_frame, trip_line

DAY = dt.datetime(2013, 1, 1)
TRIPS = ("feed_offset bigint, medallion string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
         "dropoff_longitude double, dropoff_latitude double")


def at(hours, minutes=0, seconds=0):
    return DAY + dt.timedelta(hours=hours, minutes=minutes, seconds=seconds)


def test_peaks_count_each_taxi_once(spark):
    rows = [("A", at(8), at(9)), ("A", at(8, 30), at(10)), ("B", at(9), at(9, 10)), ("B", at(9, 10), at(9, 20)),
            ("C", at(9, 10), at(30)), ("C", at(9, 10), at(30)), ("A", at(25), at(26)), ("B", at(26), at(27))]
    trips = spark.createDataFrame([(i, *r, 0.0, 0.0) for i, r in enumerate(rows)], TRIPS)
    found = {tuple(r) for r in occupancy.peak_occupancy(trips).collect()}
    assert found == {(DAY.date(), 3, at(9, 10)), (dt.date(2013, 1, 2), 2, at(25))}


def test_waiting_taxis(spark):
    nan = math.nan
    rows = [("A", at(8), at(9), -73.985, 40.7), ("A", at(10, 30), at(11, 30), 0.0, 0.0), ("B", at(8), at(8, 59), -73.98, 40.7),
            ("C", at(1), at(8, 59), 5.0, 5.0), ("C", at(2), at(8, 59), nan, 5.0), ("D", at(7), at(23), 5.0, 5.0), ("D", at(8), at(8, 30), 5.0, 5.0)]
    trips = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], TRIPS)
    found = collections.Counter()
    for row in occupancy.idle_taxis(trips, max_wait_hours=4).collect():
        found[(row.at_hour - DAY).seconds // 3600 + 24 * (row.at_hour - DAY).days, row.lon_cell, row.lat_cell] = row.n_taxis
    a, b, none = (-7399, 4070), (-7398, 4070), (None, None)
    expected = {(9, *a): 1, (10, *a): 1, **{(h, *b): 1 for h in range(9, 13)}, **{(h, *none): 1 for h in range(9, 12)}, (12, *none): 2,
                **{(h, *none): 1 for h in range(13, 16)}, **{(h, 500, 500): 1 for h in range(23, 27)}}
    assert found == expected


def test_similar_sets_match_all_pairs(spark):
    rng = random.Random(4)
    sets = {f"t{i}": {"hot", *(f"d{rng.randrange(40)}" for _ in range(rng.randrange(6)))} for i in range(150)}
    sets |= {f"x{i}": {"hot", "warm"} for i in range(3)} | {"one": {"d1"}, "": {"", "d1"}, " ": {"", "d1"}}
    rows = spark.createDataFrame([(s, i) for s, items in sets.items() for i in items], "set string, item string")
    for least in (0.5, 0.7, 1.0):
        expected = {(a, b, len(x & y), len(x & y) / len(x | y)) for a, x in sets.items() for b, y in sets.items()
                    if a < b and len(x & y) >= 2 and len(x & y) / len(x | y) >= least}
        assert {tuple(r) for r in groups.similar_sets(rows, least).collect()} == expected


def components_of(edges):
    """The least node reachable from each node."""
    least = {n: n for e in edges for n in e}
    while True:
        old = dict(least)
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
        if old == least:
            return least


def test_components(spark):
    edges = [*((i, i + 1) for i in range(40)), *((100, i) for i in range(101, 150)), (7, 7), (201, 200)]
    for kind, as_id in (("bigint", int), ("string", str)):
        given = [(as_id(a), as_id(b)) for a, b in edges]
        found = components.connected_components(spark.createDataFrame(given, f"a {kind}, b {kind}")).collect()
        assert {r.node: r.component for r in found} == components_of(given)


def networks_of(trips):
    """The rows of taxi_networks from a list of (medallion, hack_license)."""
    pairs, taxis = collections.Counter(trips), collections.Counter(m for m, _ in trips)
    regular = {(m, d) for (m, d), n in pairs.items() if 4 * n >= taxis[m]}
    least = components_of([(("taxi", m), ("taxi", o)) for m, d in regular for o, e in regular if d == e])
    network = {m: least.get(("taxi", m), ("taxi", m))[1] for m in taxis}
    return {(m, n, sum(x == n for x in network.values()), len({d for t, d in regular if network[t] == n})) for m, n in network.items()}


def test_networks_of_a_few_taxis(spark):
    trips = [("b", "1"), ("b", "2"), ("c", "2"), ("a", "3"), ("c", "3"), ("c", "9"), ("c", "9"), ("lone", "b"), ("", "x"),
             *(("many", str(i)) for i in range(5)), *(("z", "1") for _ in range(3)), *(("z", "7") for _ in range(10))]
    found = groups.taxi_networks(spark.createDataFrame(trips, "medallion string, hack_license string"))
    assert {tuple(r) for r in found.collect()} == networks_of(trips)
    assert ("many", "many", 1, 0) in networks_of(trips)


def test_networks_of_a_whole_table(spark, sf0001):
    trips = [(r.medallion, r.hack_license) for r in trip_queries.paid_trips(spark, sf0001).collect()]
    assert {tuple(r) for r in fleet_queries.taxi_driver_networks(spark, sf0001).collect()} == networks_of(trips)


def test_hotspots_match_a_flood_fill(spark, sf0001):
    points = collections.defaultdict(list)
    for r in trip_queries.paid_trips(spark, sf0001).collect():
        lon, lat = r.pickup_longitude, r.pickup_latitude
        if lon is not None and lat is not None and abs(lon) <= 180 and abs(lat) <= 90 and (lon or lat):
            points[math.floor(round(lon * 1e6) / 1000), math.floor(round(lat * 1e6) / 1000)].append((lon, lat))
    sizes = {c: len(p) for c, p in points.items()}
    least = max(t for t in sizes.values() if 2 * sum(n for n in sizes.values() if n >= t) >= sum(sizes.values()))
    left, expected = {c for c, n in sizes.items() if n >= least}, []
    while left:
        spot, edge = [], [left.pop()]
        while edge:
            x, y = edge.pop()
            spot.append((x, y))
            beside = {(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= beside
            edge += beside
        own = [p for c in spot for p in points[c]]
        name = min(spot, key=lambda c: (-sizes[c], c))
        expected.append((*name, len(spot), len(own), *(pytest.approx(sum(x) / len(own)) for x in zip(*own))))
    assert sorted(tuple(r) for r in fleet_queries.pickup_hotspots(spark, sf0001).collect()) == sorted(expected, key=lambda r: r[:2])


def test_no_trips(spark, workdir):
    lines_frame(spark, ["x"]).write.parquet(f"{workdir}/trip_lines.parquet")
    for query in (fleet_queries.taxi_driver_networks, fleet_queries.pickup_hotspots, fleet_queries.shared_driver_pools,
                  fleet_queries.revenue_totals, tip_summaries.tip_quantiles_for_period):
        assert query(spark, workdir).count() == 0


def test_trips_of_lines_and_feed_are_matched_with_repeats(spark):
    times = {"pickup_datetime": "2013-01-01T07:00:00", "dropoff_datetime": "2013-01-01 07:10:00"}
    plain = dict(medallion="M", hack_license="", payment_type="CSH", trip_distance="2.50", tip_amount="nan", **times)
    lines = lines_frame(spark, [trip_line(**plain), trip_line(**plain), trip_line(**{**plain, "medallion": "only landed"}), "short,line"])
    lines = lines.union(lines.limit(1))
    typed = trip_queries.cleaning.typed_trips(lines.limit(1)).select(
        *[(F.to_timestamp_ntz(F.replace(F.col(c), F.lit("T"), F.lit(" "))) if c.endswith("datetime") else F.col(c)).alias(c) for c in TRIP_FIELDS])
    feed = typed.withColumn("hack_license", F.lit(None).cast("string")).withColumn("tip_amount", F.lit(math.nan))
    feed = feed.union(feed).union(feed.withColumn("medallion", F.lit("only fed")))
    found = {(r.medallion, r.n_lines, r.n_feed) for r in reconciliation.reconcile(lines, feed).collect()}
    assert found == {("M", 2, 1), ("only landed", 1, 0), ("only fed", 0, 1)}


def test_tip_quantiles_from_summaries_of_several_loads(spark, sf001, workdir):
    lines = spark.read.parquet(f"{sf001}/trip_lines.parquet")
    first = F.pmod(F.xxhash64("value"), F.lit(3)) == 0
    for some in (lines.where(first), lines.where(~first)):
        tip_summaries.add_tip_summaries(some, f"{workdir}/tips")
    trips = trip_queries.parsed_trips(spark, sf001).select(tip_summaries.pickup_date("pickup_datetime").alias("day"), "tip_amount").collect()
    whole = tip_summaries.tip_quantiles(spark.read.parquet(f"{workdir}/tips")).collect()
    weeks = tip_summaries.tip_quantiles_for_period(spark, sf001).collect()
    assert len(weeks) > 4
    for row, tips in [(whole[0], [r.tip_amount for r in trips if r.day]), *(
            (w, [r.tip_amount for r in trips if r.day and r.day - dt.timedelta(r.day.weekday()) == w.week_start]) for w in weeks)]:
        assert row.n_trips == len(tips)
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert q in tips
            assert sum(t <= q for t in tips) >= (p - 0.01) * len(tips) and sum(t >= q for t in tips) >= (1 - p - 0.01) * len(tips)
