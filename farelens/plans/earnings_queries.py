"""Where, when and how taxis earn: queries for fleet planning.

Each takes (spark, tables_dir) and returns a lazy DataFrame, with its reference SQL
beside it as in trip_queries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions import pickup_date, pickup_date_text
from farelens.functions.places import cell, has_position
from farelens.operators import cleaning, rates
from farelens.operators import feed as feed_ops
from farelens.operators.shifts import driver_shifts as shifts_of
from farelens.plans.feed_queries import FEED_FIRST_DELIVERIES_SQL, feed_first_deliveries
from farelens.plans.sql_common import STAMP_DATE_SQL, TRIP_VIEWS_SQL
from farelens.sources import trip_lines_table


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.typed_trips(trip_lines_table(spark, tables_dir))


def taxi_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid trips and revenue of every taxi on every day; a null day holds the trips
    whose date cannot be read."""
    paid = cleaning.paid_trips(_trips(spark, tables_dir))
    return paid.groupBy("medallion", pickup_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue")
    )


TAXI_DAILY_REVENUE_SQL = TRIP_VIEWS_SQL + (
    f"SELECT medallion, {STAMP_DATE_SQL} AS pickup_date, count(*) AS n_trips, sum(total_amount) AS revenue "
    "FROM paid GROUP BY 1, 2"
)


def best_hour_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day of the week (1 Monday to 7 Sunday), the pickup hour with the highest
    mean surcharge per mile; of equal hours, the earliest."""
    trips = rates.with_pickup_hour(cleaning.moving_trips(_trips(spark, tables_dir)))
    day = pickup_date(pickup_date_text("pickup_datetime"))
    hourly = trips.where(day.isNotNull()).groupBy((F.weekday(day) + 1).alias("weekday"), "pickup_hour").agg(
        F.avg(rates.surcharge_per_mile()).alias("mean")
    )
    best = F.max(F.struct("mean", (-F.col("pickup_hour")).alias("earliest")))
    return hourly.groupBy("weekday").agg(best.alias("best")).select(
        "weekday", (-F.col("best.earliest")).alias("pickup_hour"), F.col("best.mean").alias("surcharge_per_mile")
    )


_WRITTEN_DATE_SQL = STAMP_DATE_SQL.replace("pickup_datetime", "split_part(pickup_datetime, ' ', 1)")
BEST_HOUR_BY_WEEKDAY_SQL = TRIP_VIEWS_SQL + (
    f", dated AS (SELECT *, {_WRITTEN_DATE_SQL} AS day FROM hours WHERE trip_distance > 0 AND surcharge >= 0) "
    "SELECT isodow(day) AS weekday, pickup_hour, avg(surcharge / trip_distance) AS surcharge_per_mile FROM dated "
    "WHERE day IS NOT NULL GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY weekday ORDER BY surcharge_per_mile DESC, pickup_hour) = 1"
)


def pickup_area_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid trips, revenue and mean money per minute for each pickup area of 0.01 by 0.01
    degree and hour of day. Trips without a position are left out."""
    trips = rates.with_pickup_hour(cleaning.paid_trips(_trips(spark, tables_dir)))
    placed = trips.where(has_position("pickup_longitude", "pickup_latitude"))
    return placed.groupBy(cell("pickup_longitude").alias("lon_cell"), cell("pickup_latitude").alias("lat_cell"), "pickup_hour").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue"),
        F.avg(rates.per_minute()).alias("mean_per_minute"),
    )


PICKUP_AREA_EARNINGS_SQL = TRIP_VIEWS_SQL + (
    "SELECT CAST(floor(CAST(pickup_longitude AS DECIMAL(12,6)) * 100) AS INTEGER) AS lon_cell, "
    "CAST(floor(CAST(pickup_latitude AS DECIMAL(12,6)) * 100) AS INTEGER) AS lat_cell, pickup_hour, count(*) AS n_trips, "
    "sum(total_amount) AS revenue, avg(total_amount / (trip_time_in_secs / 60)) AS mean_per_minute FROM hours "
    "WHERE trip_time_in_secs > 60 AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0 "
    "AND pickup_longitude BETWEEN -180 AND 180 AND pickup_latitude BETWEEN -90 AND 90 "
    "AND NOT (pickup_longitude = 0 AND pickup_latitude = 0) GROUP BY 1, 2, 3"
)


def fare_tariff_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base fare, price per mile and price per minute that best explain the fares of
    all paid trips by least squares, with the root mean squared difference.

    Means, variances and covariances come from one aggregate; the two slopes solve the
    normal equations of the centred columns. If these have no single solution, the
    prices and the difference are null.
    """
    paid = cleaning.paid_trips(_trips(spark, tables_dir)).select(
        F.col("trip_distance").alias("x"), (F.col("trip_time_in_secs") / 60).alias("y"), F.col("fare_amount").alias("z")
    )
    sums = paid.agg(
        F.count(F.lit(1)).alias("n_trips"), *[F.avg(c).alias(c) for c in "xyz"],
        *[F.covar_pop(a, b).alias(a + b) for a, b in ("xx", "xy", "yy", "xz", "yz", "zz")],
    )
    full = F.expr("xx * yy - xy * xy")
    det = F.when(full > 1e-12 * F.col("xx") * F.col("yy"), full)
    slopes = sums.withColumn("per_mile", F.expr("xz * yy - yz * xy") / det).withColumn(
        "per_minute", F.expr("yz * xx - xz * xy") / det
    )
    rest = F.greatest(F.expr("zz - per_mile * xz - per_minute * yz"), F.col("per_mile") * 0)
    return slopes.select(
        "n_trips", F.expr("z - per_mile * x - per_minute * y").alias("base_fare"), "per_mile", "per_minute", F.sqrt(rest).alias("rmse")
    )


def driver_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working shifts of every driver over the live feed, redeliveries removed, with the
    money earned per hour on shift, waiting included."""
    trips = feed_ops.feed_paid(feed_first_deliveries(spark, tables_dir)).where(
        F.col("hack_license").isNotNull() & (F.col("dropoff_datetime") > F.col("pickup_datetime"))
    )
    return shifts_of(trips, gap_hours=4.0)


DRIVER_SHIFTS_SQL = (
    f"WITH trips AS (SELECT * FROM ({FEED_FIRST_DELIVERIES_SQL}) WHERE trip_time_in_secs > 60 AND trip_distance > 0 "
    "AND NOT isnan(trip_distance) AND fare_amount > 0 AND NOT isnan(fare_amount) AND total_amount > 0 AND NOT isnan(total_amount) "
    "AND hack_license IS NOT NULL AND dropoff_datetime > pickup_datetime), "
    "ends AS (SELECT *, max(dropoff_datetime) OVER w AS before FROM trips WINDOW w AS (PARTITION BY hack_license "
    "ORDER BY pickup_datetime, feed_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), "
    "numbered AS (SELECT *, sum(CASE WHEN pickup_datetime <= before + INTERVAL 4 HOUR THEN 0 ELSE 1 END) OVER "
    "(PARTITION BY hack_license ORDER BY pickup_datetime, feed_offset) AS shift FROM ends) "
    "SELECT hack_license, min(pickup_datetime) AS shift_start, max(dropoff_datetime) AS shift_end, count(*) AS n_trips, "
    "sum(total_amount) AS revenue, sum(total_amount) / (epoch(max(dropoff_datetime) - min(pickup_datetime)) / 3600) AS revenue_per_hour "
    "FROM numbered GROUP BY hack_license, shift"
)
