"""How a fleet is used: taxis in service, waiting taxis, networks, pools and busy areas.

Each takes (spark, tables_dir) and returns a DataFrame, with its reference SQL beside it
as in trip_queries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions import pickup_hour
from farelens.functions.places import cell, has_position
from farelens.operators import aggregates, cleaning, groups, occupancy
from farelens.plans.feed_queries import FEED_FIRST_DELIVERIES_SQL
from farelens.plans.sql_common import HOUR_SQL, TRIP_VIEWS_SQL
from farelens.sources import trip_feed_table, trip_lines_table


def _paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.paid_trips(cleaning.typed_trips(trip_lines_table(spark, tables_dir)))


def _timed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with a taxi, a pickup and a later dropoff. Redeliveries stay: they change
    neither when a taxi is occupied nor where it stands."""
    return trip_feed_table(spark, tables_dir).where("medallion IS NOT NULL AND dropoff_datetime > pickup_datetime")


_TIMED_SQL = (
    f"WITH timed AS (SELECT * FROM ({FEED_FIRST_DELIVERIES_SQL}) WHERE medallion IS NOT NULL AND dropoff_datetime > pickup_datetime)"
)


def peak_taxis_in_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest number of taxis occupied at once on every day, and when."""
    return occupancy.peak_occupancy(_timed_feed(spark, tables_dir))


PEAK_TAXIS_IN_SERVICE_SQL = _TIMED_SQL + (
    ", moments AS (SELECT DISTINCT pickup_datetime AS moment FROM timed), "
    "numbers AS (SELECT moment, count(DISTINCT medallion) AS n FROM moments "
    "JOIN timed ON pickup_datetime <= moment AND moment < dropoff_datetime GROUP BY moment) "
    "SELECT CAST(moment AS DATE) AS pickup_date, n AS peak_taxis, moment AS peak_at FROM numbers "
    "QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1"
)


def idle_taxis_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where empty taxis wait at each full hour, up to four hours after their last trip."""
    return occupancy.idle_taxis(_timed_feed(spark, tables_dir), max_wait_hours=4.0)


def _cell_sql(column: str, per_degree: int = 100) -> str:
    return f"CAST(floor(CAST({column} AS DECIMAL(12,6)) * {per_degree}) AS INTEGER)"


def _position_sql(side: str) -> str:
    return (f"({side}_longitude BETWEEN -180 AND 180 AND {side}_latitude BETWEEN -90 AND 90 "
            f"AND NOT ({side}_longitude = 0 AND {side}_latitude = 0))")


IDLE_TAXIS_BY_AREA_SQL = _TIMED_SQL + (
    ", hours AS (SELECT unnest(generate_series(min(date_trunc('hour', pickup_datetime)), max(dropoff_datetime) + INTERVAL 5 HOUR, "
    "INTERVAL 1 HOUR)) AS t FROM timed), "
    "last AS (SELECT t, timed.* FROM hours JOIN timed ON dropoff_datetime <= t AND dropoff_datetime > t - INTERVAL 4 HOUR "
    "QUALIFY row_number() OVER (PARTITION BY t, medallion ORDER BY dropoff_datetime DESC, pickup_datetime DESC, feed_offset) = 1), "
    "busy AS (SELECT DISTINCT t, medallion FROM hours JOIN timed ON pickup_datetime <= t AND t < dropoff_datetime) "
    f"SELECT t AS at_hour, CASE WHEN {_position_sql('dropoff')} THEN {_cell_sql('dropoff_longitude')} END AS lon_cell, "
    f"CASE WHEN {_position_sql('dropoff')} THEN {_cell_sql('dropoff_latitude')} END AS lat_cell, count(*) AS n_taxis "
    "FROM last ANTI JOIN busy USING (t, medallion) GROUP BY 1, 2, 3"
)


def shared_driver_pools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of taxis that share at least two drivers and half of the drivers of both."""
    pairs = aggregates.taxi_driver_pairs(_paid(spark, tables_dir))
    found = groups.similar_sets(pairs.select(F.col("medallion").alias("set"), F.col("hack_license").alias("item")))
    return found.withColumnsRenamed({"set_a": "medallion_a", "set_b": "medallion_b"})


SHARED_DRIVER_POOLS_SQL = TRIP_VIEWS_SQL + (
    ", pairs AS (SELECT DISTINCT medallion, hack_license FROM paid), "
    "sizes AS (SELECT medallion, count(*) AS n FROM pairs GROUP BY 1), "
    "shared AS (SELECT a.medallion AS medallion_a, b.medallion AS medallion_b, count(*) AS n_shared "
    "FROM pairs a JOIN pairs b ON a.hack_license = b.hack_license AND a.medallion < b.medallion GROUP BY 1, 2) "
    "SELECT medallion_a, medallion_b, n_shared, n_shared / (x.n + y.n - n_shared) AS similarity FROM shared "
    "JOIN sizes x ON x.medallion = medallion_a JOIN sizes y ON y.medallion = medallion_b "
    "WHERE n_shared >= 2 AND n_shared / (x.n + y.n - n_shared) >= 0.5"
)


def taxi_driver_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of taxis linked by their regular drivers, which tell fleets from single owners."""
    return groups.taxi_networks(_paid(spark, tables_dir), min_share=0.25)


def pickup_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected areas, in cells of 0.001 degree, where half of all passengers are picked up."""
    trips = _paid(spark, tables_dir).where(has_position("pickup_longitude", "pickup_latitude"))
    return groups.hotspots(trips.select(
        cell("pickup_longitude", 1000).alias("lon_cell"), cell("pickup_latitude", 1000).alias("lat_cell"),
        F.col("pickup_longitude").alias("longitude"), F.col("pickup_latitude").alias("latitude")))


def revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue by area, hour and payment type, with all subtotals.

    level names what a row is grouped by, from 'area+hour+payment' to 'all'. Trips are
    aggregated once to the finest level; the subtotals are made from its rows.
    """
    trips = _paid(spark, tables_dir)
    placed = has_position("pickup_longitude", "pickup_latitude")
    area = F.struct(F.when(placed, cell("pickup_longitude")).alias("lon_cell"), F.when(placed, cell("pickup_latitude")).alias("lat_cell"))
    finest = trips.groupBy(area.alias("area"), pickup_hour("pickup_datetime").alias("pickup_hour"), "payment_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("total"))
    totals = finest.cube("area", "pickup_hour", "payment_type").agg(
        F.concat_ws("+", *[F.when(F.grouping(c) == 0, name) for c, name in (("area", "area"), ("pickup_hour", "hour"), ("payment_type", "payment"))]).alias("level"),
        F.sum("n").alias("n_trips"), F.sum("total").alias("revenue"))
    return totals.select(
        F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), "area.lon_cell", "area.lat_cell",
        "pickup_hour", "payment_type", "n_trips", "revenue")


REVENUE_TOTALS_SQL = TRIP_VIEWS_SQL + (
    f", placed AS (SELECT *, {HOUR_SQL} AS pickup_hour, CASE WHEN {_position_sql('pickup')} THEN {_cell_sql('pickup_longitude')} END AS lon_cell, "
    f"CASE WHEN {_position_sql('pickup')} THEN {_cell_sql('pickup_latitude')} END AS lat_cell FROM paid) "
    + " UNION ALL ".join(
        f"SELECT '{level}' AS level, {', '.join(c if c in used else f'NULL AS {c}' for c in ('lon_cell', 'lat_cell', 'pickup_hour', 'payment_type'))}, "
        "count(*) AS n_trips, sum(total_amount) AS revenue FROM placed " + (f"GROUP BY {', '.join(used)}" if used else "HAVING count(*) > 0")
        for level, used in (
            ("area+hour+payment", ("lon_cell", "lat_cell", "pickup_hour", "payment_type")), ("area+hour", ("lon_cell", "lat_cell", "pickup_hour")),
            ("area+payment", ("lon_cell", "lat_cell", "payment_type")), ("hour+payment", ("pickup_hour", "payment_type")),
            ("area", ("lon_cell", "lat_cell")), ("hour", ("pickup_hour",)), ("payment", ("payment_type",)), ("all", ())))
)
