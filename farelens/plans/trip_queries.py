"""Batch queries over the raw trip lines, one function per question.

Each query takes (spark, tables_dir), where tables_dir holds trip_lines.parquet
(and payment_types.parquet where needed), and returns a lazy DataFrame. The
plans parse only the fields a query reads: Catalyst prunes the other typed
columns, and the Parquet scan reads the one `value` column (plus file_name and
line_no when the result carries them).

Beside most queries sits its reference SQL (DuckDB dialect, over views named
after the tables), which states the same result independently and is used by
the tests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions import is_cash, pickup_date_text
from farelens.operators import aggregates as agg
from farelens.operators import audit, cleaning, rates, stats
from farelens.operators.halving import halving_fold
from farelens.plans import questions
from farelens.plans.sql_common import HOUR_SQL, TRIP_VIEWS_SQL, round2_sql
from farelens.schema import AMOUNT_FIELDS
from farelens.sources import payment_types_table, trip_lines_table

TOP_K = 10


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_lines_table(spark, tables_dir)


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.typed_trips(_lines(spark, tables_dir))


# --- Parsing and cleaning ---------------------------------------------------


def parse_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed 17-column trips of every well-formed line (header lines included)."""
    return _trips(spark, tables_dir)


PARSE_TRIP_LINES_SQL = TRIP_VIEWS_SQL + "SELECT * FROM trips"


def malformed_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: lines without exactly 17 fields, with their field count."""
    return cleaning.malformed_lines(_lines(spark, tables_dir))


MALFORMED_TRIP_LINES_SQL = (
    "SELECT file_name, line_no, value, CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields "
    "FROM trip_lines WHERE len(string_split(value, ',')) <> 17"
)


def paid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips passing the paid rule (duration > 60 s, distance, fare and total > 0), for the taxi and per-minute rankings."""
    return cleaning.paid_trips(_trips(spark, tables_dir))


PAID_TRIPS_SQL = TRIP_VIEWS_SQL + "SELECT * FROM paid"


def moving_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips passing the moving rule (distance > 0, surcharge >= 0), for the best-hour question."""
    return cleaning.moving_trips(_trips(spark, tables_dir))


MOVING_TRIPS_SQL = TRIP_VIEWS_SQL + "SELECT * FROM moving"


def parsed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips whose distance, surcharge, tip and total are numbers, for payment, per-mile and tip questions."""
    return cleaning.parsed_trips(_trips(spark, tables_dir))


PARSED_TRIPS_SQL = TRIP_VIEWS_SQL + "SELECT * FROM parsed"


def pickup_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable pickup hour of each trip; trips without one are dropped."""
    return rates.with_pickup_hour(_trips(spark, tables_dir)).select("file_name", "line_no", "pickup_hour")


PICKUP_HOURS_SQL = TRIP_VIEWS_SQL + "SELECT file_name, line_no, pickup_hour FROM hours"


def trip_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed trip: money per minute, money per mile, surcharge per mile and the cash flag."""
    return rates.trip_rates(_trips(spark, tables_dir))


TRIP_RATES_SQL = TRIP_VIEWS_SQL + (
    "SELECT file_name, line_no, "
    "CASE WHEN trip_time_in_secs > 0 THEN total_amount / (trip_time_in_secs / 60) END AS per_minute, "
    "CASE WHEN trip_distance > 0 THEN total_amount / trip_distance END AS per_mile, "
    "CASE WHEN trip_distance > 0 THEN surcharge / trip_distance END AS surcharge_per_mile, "
    "coalesce(payment_type = 'CSH', false) AS is_cash FROM trips"
)


def well_formed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with exactly 17 fields, unchanged (the input of typed parsing)."""
    return cleaning.drop_malformed(_lines(spark, tables_dir))


WELL_FORMED_LINES_SQL = "SELECT file_name, line_no, value FROM trip_lines WHERE len(string_split(value, ',')) = 17"


def trips_with_pickup_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips with their pickup hour; trips without a readable hour are dropped."""
    return rates.with_pickup_hour(_trips(spark, tables_dir))


TRIPS_WITH_PICKUP_HOUR_SQL = TRIP_VIEWS_SQL + "SELECT * FROM hours"


def trips_with_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips of positive duration with their money per minute."""
    return rates.with_per_minute(_trips(spark, tables_dir))


TRIPS_WITH_PER_MINUTE_SQL = TRIP_VIEWS_SQL + (
    "SELECT *, total_amount / (trip_time_in_secs / 60) AS per_minute FROM trips WHERE trip_time_in_secs > 0"
)


def trips_with_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips of positive distance with their money per mile (may be negative)."""
    return rates.with_per_mile(_trips(spark, tables_dir))


TRIPS_WITH_PER_MILE_SQL = TRIP_VIEWS_SQL + (
    "SELECT *, total_amount / trip_distance AS per_mile FROM trips WHERE trip_distance > 0"
)


def trips_with_surcharge_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips with the surcharge per mile (NULL without a positive distance)."""
    return rates.with_surcharge_per_mile(_trips(spark, tables_dir))


TRIPS_WITH_SURCHARGE_PER_MILE_SQL = TRIP_VIEWS_SQL + (
    "SELECT *, CASE WHEN trip_distance > 0 THEN surcharge / trip_distance END AS surcharge_per_mile FROM trips"
)


def trips_with_is_cash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips with the cash flag (payment text exactly CSH)."""
    return rates.with_is_cash(_trips(spark, tables_dir))


TRIPS_WITH_IS_CASH_SQL = TRIP_VIEWS_SQL + "SELECT *, coalesce(payment_type = 'CSH', false) AS is_cash FROM trips"


# --- Taxis and drivers ------------------------------------------------------


def taxi_driver_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (taxi, driver) pairs seen on paid trips, keys compared exactly."""
    return agg.taxi_driver_pairs(cleaning.paid_trips(_trips(spark, tables_dir)))


TAXI_DRIVER_PAIRS_SQL = TRIP_VIEWS_SQL + "SELECT DISTINCT medallion, hack_license FROM paid"


def drivers_per_taxi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every taxi's exact distinct drivers and paid-trip rows, not only the top ten."""
    return agg.drivers_per_taxi(cleaning.paid_trips(_trips(spark, tables_dir)))


DRIVERS_PER_TAXI_SQL = TRIP_VIEWS_SQL + (
    "SELECT medallion, count(DISTINCT hack_license) AS n_drivers, count(*) AS n_trips FROM paid GROUP BY 1"
)


def top_taxis_by_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten taxis with the most distinct drivers on paid trips."""
    return questions.top_taxis_by_drivers(_trips(spark, tables_dir), TOP_K)


TOP_TAXIS_BY_DRIVERS_SQL = TRIP_VIEWS_SQL + (
    "SELECT medallion, count(DISTINCT hack_license) AS n_drivers FROM paid GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)


def approx_drivers_per_taxi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct drivers per taxi (HLL sketch), every taxi."""
    return agg.approx_drivers_per_taxi(cleaning.paid_trips(_trips(spark, tables_dir)))


def approx_top_taxis_by_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten taxis with the most drivers, ranked by estimated distinct counts."""
    est = agg.approx_drivers_per_taxi(cleaning.paid_trips(_trips(spark, tables_dir)))
    return stats.top_k(est, "n_drivers_est", TOP_K, ["medallion"])


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct taxis and drivers on well-formed lines (about 0.8%
    relative error, from fixed-size HLL sketches)."""
    trips = _trips(spark, tables_dir)
    return trips.agg(
        agg.approx_distinct("medallion", 14).alias("n_medallions_est"),
        agg.approx_distinct("hack_license", 14).alias("n_drivers_est"),
    )


def busiest_taxis_by_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten taxis with the most paid trips, repeats counted."""
    counts = agg.trips_per_taxi(cleaning.paid_trips(_trips(spark, tables_dir)))
    return stats.top_k(counts, "n_trips", TOP_K, ["medallion"])


BUSIEST_TAXIS_BY_TRIPS_SQL = TRIP_VIEWS_SQL + (
    "SELECT medallion, count(*) AS n_trips FROM paid GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)


def top_drivers_by_taxis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten drivers who drove the most distinct taxis on paid trips."""
    counts = agg.taxis_per_driver(cleaning.paid_trips(_trips(spark, tables_dir)))
    return stats.top_k(counts, "n_taxis", TOP_K, ["hack_license"])


TOP_DRIVERS_BY_TAXIS_SQL = TRIP_VIEWS_SQL + (
    "SELECT hack_license, count(DISTINCT medallion) AS n_taxis FROM paid GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)


def driver_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every driver's count, sum and mean of per-trip money per minute on paid trips."""
    return agg.driver_per_minute(cleaning.paid_trips(_trips(spark, tables_dir)))


_RATE_MIN = "total_amount / (trip_time_in_secs / 60)"
DRIVER_PER_MINUTE_SQL = TRIP_VIEWS_SQL + (
    f"SELECT hack_license, count(*) AS n_trips, sum({_RATE_MIN}) AS sum_per_minute, "
    f"avg({_RATE_MIN}) AS mean_per_minute FROM paid GROUP BY 1"
)


def top_drivers_per_minute_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten drivers with the largest sum of per-trip money per minute."""
    return questions.top_drivers_per_minute(_trips(spark, tables_dir), TOP_K, "sum")


TOP_DRIVERS_PER_MINUTE_SUM_SQL = TRIP_VIEWS_SQL + (
    f"SELECT hack_license, sum({_RATE_MIN}) AS sum_per_minute FROM paid GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)


def top_drivers_per_minute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten drivers with the highest mean per-trip money per minute."""
    return questions.top_drivers_per_minute(_trips(spark, tables_dir), TOP_K, "mean")


TOP_DRIVERS_PER_MINUTE_MEAN_SQL = TRIP_VIEWS_SQL + (
    f"SELECT hack_license, avg({_RATE_MIN}) AS mean_per_minute FROM paid GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)


def top_drivers_per_minute_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup hour, the three drivers with the largest per-minute sum."""
    paid = rates.with_pickup_hour(cleaning.paid_trips(_trips(spark, tables_dir)))
    sums = paid.groupBy("pickup_hour", "hack_license").agg(F.sum(rates.per_minute()).alias("sum_per_minute"))
    return stats.top_k_per_group(sums, "pickup_hour", "sum_per_minute", 3, ["hack_license"])


TOP_DRIVERS_PER_MINUTE_BY_HOUR_SQL = TRIP_VIEWS_SQL + (
    f"SELECT pickup_hour, hack_license, sum_per_minute FROM (SELECT pickup_hour, hack_license, "
    f"sum({_RATE_MIN}) AS sum_per_minute FROM hours WHERE trip_time_in_secs > 60 AND trip_distance > 0 "
    "AND fare_amount > 0 AND total_amount > 0 GROUP BY 1, 2) "
    "QUALIFY row_number() OVER (PARTITION BY pickup_hour ORDER BY sum_per_minute DESC, hack_license) <= 3"
)


def driver_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver: trips, mean money per mile and its pairwise-halving fold."""
    rows = rates.with_per_mile(cleaning.parsed_trips(_trips(spark, tables_dir)))
    # One pass: the fold's segments also carry each run's count and rate sum.
    folds = halving_fold(rows, "hack_license", ["pickup_datetime"], "per_mile", "halving_per_mile", with_mean=True)
    return folds.select("hack_license", F.col("n_rows").alias("n_trips"), "mean_per_mile", "halving_per_mile")


_HALVING_SQL = (
    "list_reduce(list(total_amount / trip_distance ORDER BY pickup_datetime, total_amount / trip_distance), "
    "lambda a, b: (a + b) / 2)"
)
DRIVER_PER_MILE_SQL = TRIP_VIEWS_SQL + (
    "SELECT hack_license, count(*) AS n_trips, avg(total_amount / trip_distance) AS mean_per_mile, "
    f"{_HALVING_SQL} AS halving_per_mile FROM parsed WHERE trip_distance > 0 GROUP BY 1"
)


def top_drivers_per_mile_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten drivers with the highest mean money per mile over parsed trips of positive distance."""
    return questions.top_drivers_per_mile(_trips(spark, tables_dir), TOP_K, "mean")


TOP_DRIVERS_PER_MILE_MEAN_SQL = TRIP_VIEWS_SQL + (
    "SELECT hack_license, avg(total_amount / trip_distance) AS mean_per_mile FROM parsed "
    "WHERE trip_distance > 0 GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)


def top_drivers_per_mile_halving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten drivers ranked by the pairwise-halving fold of money per mile in pickup-text order."""
    return questions.top_drivers_per_mile(_trips(spark, tables_dir), TOP_K, "halving")


TOP_DRIVERS_PER_MILE_HALVING_SQL = TRIP_VIEWS_SQL + (
    f"SELECT hack_license, {_HALVING_SQL} AS halving_per_mile FROM parsed WHERE trip_distance > 0 "
    "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)


def driver_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per driver: lines, paid trips, taxis, per-minute sum, per-mile mean.

    One aggregate over one scan: each rule is a flag on the row, so the
    conditional aggregates replace three separate passes and joins.
    """
    trips = _trips(spark, tables_dir)
    paid = cleaning.paid_rule()
    mile = cleaning.parsed_rule() & (F.col("trip_distance") > 0)
    return trips.groupBy("hack_license").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.coalesce(paid, F.lit(False))).alias("n_paid"),
        F.count_distinct(F.when(paid, F.col("medallion"))).alias("n_taxis"),
        F.sum(F.when(paid, rates.per_minute())).alias("sum_per_minute"),
        F.avg(F.when(mile, rates.per_mile())).alias("mean_per_mile"),
    )


DRIVER_SCORECARD_SQL = TRIP_VIEWS_SQL + (
    "SELECT hack_license, count(*) AS n_lines, "
    "count(*) FILTER (WHERE trip_time_in_secs > 60 AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0) AS n_paid, "
    "count(DISTINCT medallion) FILTER (WHERE trip_time_in_secs > 60 AND trip_distance > 0 AND fare_amount > 0 "
    "AND total_amount > 0) AS n_taxis, "
    f"sum({_RATE_MIN}) FILTER (WHERE trip_time_in_secs > 60 AND trip_distance > 0 AND fare_amount > 0 "
    "AND total_amount > 0) AS sum_per_minute, "
    "avg(total_amount / trip_distance) FILTER (WHERE trip_distance > 0 AND surcharge IS NOT NULL "
    "AND tip_amount IS NOT NULL AND total_amount IS NOT NULL) AS mean_per_mile FROM trips GROUP BY 1"
)


def taxi_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per taxi: drivers, paid trips, revenue and revenue per minute worked."""
    paid = cleaning.paid_trips(_trips(spark, tables_dir))
    return paid.groupBy("medallion").agg(
        F.count_distinct("hack_license").alias("n_drivers"),
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("total_amount").alias("revenue"),
        (F.sum("total_amount") / F.sum(F.col("trip_time_in_secs") / F.lit(60.0))).alias("revenue_per_minute"),
    )


TAXI_SCORECARD_SQL = TRIP_VIEWS_SQL + (
    "SELECT medallion, count(DISTINCT hack_license) AS n_drivers, count(*) AS n_trips, "
    "sum(total_amount) AS revenue, sum(total_amount) / sum(trip_time_in_secs / 60) AS revenue_per_minute "
    "FROM paid GROUP BY 1"
)


# --- Hours and payments -----------------------------------------------------


def hourly_surcharge_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup hour of moving trips: trips and mean surcharge per mile (a mean of ratios)."""
    return questions.hourly_surcharge(_trips(spark, tables_dir))


HOURLY_SURCHARGE_PER_MILE_SQL = TRIP_VIEWS_SQL + (
    "SELECT pickup_hour, count(*) AS n_trips, avg(surcharge / trip_distance) AS surcharge_per_mile "
    "FROM hours WHERE trip_distance > 0 AND surcharge >= 0 GROUP BY 1"
)


def best_hour_surcharge_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pickup hour with the highest mean surcharge per mile (the best hour to work)."""
    return questions.best_hour(_trips(spark, tables_dir), 1)


BEST_HOUR_SURCHARGE_PER_MILE_SQL = TRIP_VIEWS_SQL + (
    "SELECT pickup_hour, avg(surcharge / trip_distance) AS surcharge_per_mile FROM hours "
    "WHERE trip_distance > 0 AND surcharge >= 0 GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"
)


def hourly_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup hour of paid trips: trips, mean per-trip speed in miles per
    hour, and total miles over total hours driven. Traffic speed is the other
    half of the best-hour question: fast hours earn more per minute."""
    paid = rates.with_pickup_hour(cleaning.paid_trips(_trips(spark, tables_dir)))
    hours = F.col("trip_time_in_secs") / F.lit(3600.0)
    return paid.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg(F.col("trip_distance") / hours).alias("mean_mph"),
        (F.sum("trip_distance") / F.sum(hours)).alias("overall_mph"),
    )


HOURLY_SPEED_PROFILE_SQL = TRIP_VIEWS_SQL + (
    "SELECT pickup_hour, count(*) AS n_trips, avg(trip_distance / (trip_time_in_secs / 3600)) AS mean_mph, "
    "sum(trip_distance) / sum(trip_time_in_secs / 3600) AS overall_mph FROM hours "
    "WHERE trip_time_in_secs > 60 AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0 GROUP BY 1"
)


def card_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup hour of parsed trips: percentage not paid in cash, two decimals half-to-even."""
    return questions.card_share_hourly(_trips(spark, tables_dir))


_CASH_SHARE = "count(*) FILTER (WHERE payment_type = 'CSH') / count(*)"
CARD_SHARE_BY_HOUR_SQL = TRIP_VIEWS_SQL + (
    f"SELECT pickup_hour, {round2_sql(f'(1 - {_CASH_SHARE}) * 100')} AS card_pct FROM hours "
    "WHERE trip_distance IS NOT NULL AND surcharge IS NOT NULL AND tip_amount IS NOT NULL "
    "AND total_amount IS NOT NULL GROUP BY 1"
)


def payment_share_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash and card percentages of all parsed trips, including those without a readable hour."""
    return questions.payment_share(_trips(spark, tables_dir))


PAYMENT_SHARE_OVERALL_SQL = TRIP_VIEWS_SQL + (
    f"SELECT {round2_sql('100 - p')} AS cash_pct, {round2_sql('p')} AS card_pct FROM ("
    "SELECT count(*) FILTER (WHERE payment_type IS DISTINCT FROM 'CSH') / nullif(count(*), 0) * 100 AS p "
    "FROM parsed)"
)


def daily_card_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup date text: trips and the non-cash percentage (two decimals)."""
    parsed = rates.with_pickup_hour(cleaning.parsed_trips(_trips(spark, tables_dir)))
    return parsed.groupBy(pickup_date_text("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        agg.card_pct(F.count_if(is_cash("payment_type")), F.count(F.lit(1))).alias("card_pct"),
    )


DAILY_CARD_SHARE_SQL = TRIP_VIEWS_SQL + (
    f"SELECT split_part(pickup_datetime, ' ', 1) AS pickup_date, count(*) AS n_trips, "
    f"{round2_sql(f'(1 - {_CASH_SHARE}) * 100')} AS card_pct FROM hours "
    "WHERE trip_distance IS NOT NULL AND surcharge IS NOT NULL AND tip_amount IS NOT NULL "
    "AND total_amount IS NOT NULL GROUP BY 1"
)


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup hour: trips, cash trips, unrounded card share, mean tip and total."""
    parsed = rates.with_pickup_hour(cleaning.parsed_trips(_trips(spark, tables_dir)))
    n = F.count(F.lit(1))
    cash = F.count_if(is_cash("payment_type"))
    return parsed.groupBy("pickup_hour").agg(
        n.alias("n_trips"),
        cash.alias("n_cash"),
        (F.lit(100.0) * (n - cash) / n).alias("card_pct"),
        F.avg("tip_amount").alias("mean_tip"),
        F.avg("total_amount").alias("mean_total"),
    )


HOURLY_PROFILE_SQL = TRIP_VIEWS_SQL + (
    "SELECT pickup_hour, count(*) AS n_trips, count(*) FILTER (WHERE payment_type = 'CSH') AS n_cash, "
    "100.0 * (count(*) - count(*) FILTER (WHERE payment_type = 'CSH')) / count(*) AS card_pct, "
    "avg(tip_amount) AS mean_tip, avg(total_amount) AS mean_total FROM hours "
    "WHERE trip_distance IS NOT NULL AND surcharge IS NOT NULL AND tip_amount IS NOT NULL "
    "AND total_amount IS NOT NULL GROUP BY 1"
)


def payment_mix_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment text: trips, share of all parsed trips, and the code's label.

    The per-text counts have one row per distinct text; the total is a scalar
    subquery over those counts, and the code table is a small dimension joined
    after the aggregate.
    """
    parsed = cleaning.parsed_trips(_trips(spark, tables_dir))
    counts = parsed.groupBy("payment_type").agg(F.count(F.lit(1)).alias("n_trips"))
    total = counts.agg(F.sum("n_trips")).scalar()
    labels = payment_types_table(spark, tables_dir).select("payment_type", "description")
    return (
        counts.withColumn("share_pct", F.lit(100.0) * F.col("n_trips") / total)
        .join(labels, "payment_type", "left")
        .select("payment_type", "description", "n_trips", "share_pct")
    )


PAYMENT_MIX_BY_TYPE_SQL = TRIP_VIEWS_SQL + (
    "SELECT c.payment_type, p.description, c.n_trips, 100.0 * c.n_trips / sum(c.n_trips) OVER () AS share_pct "
    "FROM (SELECT payment_type, count(*) AS n_trips FROM parsed GROUP BY 1) c "
    "LEFT JOIN payment_types p ON p.payment_type = c.payment_type"
)


# --- Tips and amounts -------------------------------------------------------


def tip_share_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment text, over parsed trips with a positive fare: trips, the
    mean per-trip tip as a percentage of the fare, and all tips as a
    percentage of all fares. Cash tips are rarely recorded, which this shows."""
    parsed = cleaning.parsed_trips(_trips(spark, tables_dir)).where(F.col("fare_amount") > 0)
    return parsed.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg(F.lit(100.0) * F.col("tip_amount") / F.col("fare_amount")).alias("mean_tip_pct"),
        (F.lit(100.0) * F.sum("tip_amount") / F.sum("fare_amount")).alias("tips_over_fares_pct"),
    )


TIP_SHARE_BY_PAYMENT_SQL = TRIP_VIEWS_SQL + (
    "SELECT payment_type, count(*) AS n_trips, avg(100.0 * tip_amount / fare_amount) AS mean_tip_pct, "
    "100.0 * sum(tip_amount) / sum(fare_amount) AS tips_over_fares_pct FROM parsed WHERE fare_amount > 0 GROUP BY 1"
)




def tip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median and quartiles (interpolated) of the tip over parsed trips."""
    return questions.tip_summary(_trips(spark, tables_dir))


TIP_SUMMARY_SQL = TRIP_VIEWS_SQL + (
    "SELECT avg(tip_amount) AS mean_tip, quantile_cont(tip_amount, 0.5) AS median_tip, "
    "quantile_cont(tip_amount, 0.25) AS q1, quantile_cont(tip_amount, 0.75) AS q3 FROM parsed"
)


def mean_tip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean tip over parsed trips (zero tips and cash trips count); one row."""
    return stats.column_mean(cleaning.parsed_trips(_trips(spark, tables_dir)), "tip_amount")


MEAN_TIP_SQL = TRIP_VIEWS_SQL + "SELECT avg(tip_amount) AS mean_tip_amount FROM parsed"


def tip_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated q1, median and q3 of the tip over parsed trips; one row."""
    return stats.exact_quartiles(cleaning.parsed_trips(_trips(spark, tables_dir)), "tip_amount")


TIP_QUARTILES_SQL = TRIP_VIEWS_SQL + (
    "SELECT quantile_cont(tip_amount, 0.25) AS q1, quantile_cont(tip_amount, 0.5) AS median, "
    "quantile_cont(tip_amount, 0.75) AS q3 FROM parsed"
)


def top_total_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest total_amount values of parsed trips, duplicates kept."""
    parsed = cleaning.parsed_trips(_trips(spark, tables_dir)).select("total_amount")
    return stats.top_k(parsed, "total_amount", TOP_K)


TOP_TOTAL_AMOUNTS_SQL = TRIP_VIEWS_SQL + "SELECT total_amount FROM parsed ORDER BY 1 DESC LIMIT 10"


def tip_summary_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip mean, median and quartiles separately for cash and card trips."""
    parsed = cleaning.parsed_trips(_trips(spark, tables_dir))
    parsed = parsed.select(is_cash("payment_type").alias("is_cash"), "tip_amount")
    return stats.mean_and_quartiles(parsed, "tip_amount", ["is_cash"]).select(
        "is_cash", "n", F.col("mean").alias("mean_tip"), F.col("median").alias("median_tip"), "q1", "q3"
    )


TIP_SUMMARY_BY_PAYMENT_SQL = TRIP_VIEWS_SQL + (
    "SELECT coalesce(payment_type = 'CSH', false) AS is_cash, count(*) AS n, avg(tip_amount) AS mean_tip, "
    "quantile_cont(tip_amount, 0.5) AS median_tip, quantile_cont(tip_amount, 0.25) AS q1, "
    "quantile_cont(tip_amount, 0.75) AS q3 FROM parsed GROUP BY 1"
)


def tip_summary_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip mean, median and quartiles for each pickup hour."""
    parsed = rates.with_pickup_hour(cleaning.parsed_trips(_trips(spark, tables_dir)))
    return stats.mean_and_quartiles(parsed, "tip_amount", ["pickup_hour"]).select(
        "pickup_hour", "n", F.col("mean").alias("mean_tip"), F.col("median").alias("median_tip"), "q1", "q3"
    )


TIP_SUMMARY_BY_HOUR_SQL = TRIP_VIEWS_SQL + (
    "SELECT pickup_hour, count(*) AS n, avg(tip_amount) AS mean_tip, quantile_cont(tip_amount, 0.5) AS median_tip, "
    "quantile_cont(tip_amount, 0.25) AS q1, quantile_cont(tip_amount, 0.75) AS q3 FROM hours "
    "WHERE trip_distance IS NOT NULL AND surcharge IS NOT NULL AND tip_amount IS NOT NULL "
    "AND total_amount IS NOT NULL GROUP BY 1"
)


def _values_by_column(trips: DataFrame, cols) -> DataFrame:
    """column_name and value for every amount of parsed trips."""
    return cleaning.parsed_trips(trips).select(*cols).unpivot([], list(cols), "column_name", "value")


def _every_column(found: DataFrame, cols) -> DataFrame:
    """found with a row for each column, also for those without values."""
    names = found.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(found, "column_name", "left")


def column_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and interpolated quartiles of distance and each money column, one row per
    column, all from one scan."""
    found = stats.mean_and_quartiles(_values_by_column(_trips(spark, tables_dir), AMOUNT_FIELDS), "value", ["column_name"])
    return _every_column(found, AMOUNT_FIELDS).select(
        "column_name", F.coalesce("n", F.lit(0)).alias("n"), "mean", "q1", "median", "q3")


COLUMN_STATISTICS_SQL = TRIP_VIEWS_SQL + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3 FROM parsed"
    for c in AMOUNT_FIELDS
)


def total_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated q1, median and q3 of total_amount within 1% rank error."""
    parsed = cleaning.parsed_trips(_trips(spark, tables_dir))
    return stats.approx_quartiles(parsed, "total_amount", rel_error=0.01)


_DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_tip_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated deciles of the tip (1% rank error), one row per p."""
    parsed = cleaning.parsed_trips(_trips(spark, tables_dir))
    q = parsed.agg(F.percentile_approx("tip_amount", _DECILES, stats.accuracy_for(0.01)).alias("_q"))
    ps = F.array(*[F.lit(p) for p in _DECILES])
    return q.select(
        F.inline(F.arrays_zip(ps.alias("p"), F.coalesce(F.col("_q"), F.array_repeat(F.lit(None).cast("double"), 9)).alias("tip_amount")))
    )


def iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact discrete quartiles and 1.5 IQR fences of total_amount and tip_amount."""
    cols = ("total_amount", "tip_amount")
    counts = stats.value_counts(_values_by_column(_trips(spark, tables_dir), cols), "value", ["column_name"])
    return _every_column(stats.discrete_quartiles(counts, ["column_name"]), cols).select("column_name", "q1", "q3", *stats.fence_exprs())


def _fences_sql(c: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence "
        f"FROM (SELECT quantile_disc({c}, 0.25) AS q1, quantile_disc({c}, 0.75) AS q3 FROM parsed)"
    )


IQR_FENCES_SQL = TRIP_VIEWS_SQL + _fences_sql("total_amount") + " UNION ALL " + _fences_sql("tip_amount")


def total_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed trip whose total_amount lies strictly outside the exact 1.5 IQR fences, with its side."""
    return questions.outliers(_trips(spark, tables_dir), "total_amount", exact=True)


def tip_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed trip whose tip_amount lies strictly outside the exact 1.5 IQR fences, with its side."""
    return questions.outliers(_trips(spark, tables_dir), "tip_amount", exact=True)


def _outliers_sql(c: str) -> str:
    return TRIP_VIEWS_SQL + (
        f", f AS (SELECT quantile_disc({c}, 0.25) AS q1, quantile_disc({c}, 0.75) AS q3 FROM parsed) "
        f"SELECT file_name, line_no, {c}, CASE WHEN {c} < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side "
        f"FROM parsed, f WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)"
    )


TOTAL_OUTLIERS_SQL = _outliers_sql("total_amount")
TIP_OUTLIERS_SQL = _outliers_sql("tip_amount")


def _top_outliers(spark: SparkSession, tables_dir: str, col: str, exact: bool) -> DataFrame:
    return questions.top_outliers(_trips(spark, tables_dir), col, TOP_K, exact=exact)


def top_total_outliers_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten largest IQR outliers of total_amount, with exact discrete quartiles."""
    return _top_outliers(spark, tables_dir, "total_amount", exact=True)


def top_total_outliers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the saved outlier job computes it: quartiles from a 1% rank-error sketch."""
    return _top_outliers(spark, tables_dir, "total_amount", exact=False)


def top_tip_outliers_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten largest IQR outliers of tip_amount, with exact discrete quartiles."""
    return _top_outliers(spark, tables_dir, "tip_amount", exact=True)


def _top_outliers_sql(c: str) -> str:
    return TRIP_VIEWS_SQL + (
        f", f AS (SELECT quantile_disc({c}, 0.25) AS q1, quantile_disc({c}, 0.75) AS q3 FROM parsed) "
        f"SELECT {c} FROM parsed, f WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1) "
        "ORDER BY 1 DESC LIMIT 10"
    )


TOP_TOTAL_OUTLIERS_EXACT_SQL = _top_outliers_sql("total_amount")
TOP_TIP_OUTLIERS_EXACT_SQL = _top_outliers_sql("tip_amount")


# --- Audits -----------------------------------------------------------------


def cleaning_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines kept and dropped by each cleaning rule, as a validation report."""
    return audit.cleaning_rule_counts(_lines(spark, tables_dir))


CLEANING_RULE_COUNTS_SQL = TRIP_VIEWS_SQL + (
    ", n AS (SELECT count(*) AS n FROM trip_lines) "
    "SELECT rule, kept, n - kept AS dropped FROM n, ("
    "SELECT 'well_formed' AS rule, (SELECT count(*) FROM trips) AS kept UNION ALL "
    "SELECT 'paid', (SELECT count(*) FROM paid) UNION ALL "
    "SELECT 'moving', (SELECT count(*) FROM moving) UNION ALL "
    "SELECT 'parsed', (SELECT count(*) FROM parsed))"
)


def numeric_field_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric field of well-formed lines: empty fields and texts that are not numbers."""
    return audit.numeric_field_defects(_lines(spark, tables_dir))


def duplicate_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed line texts held by two or more rows, with row and file counts."""
    return audit.duplicate_lines(_lines(spark, tables_dir))


DUPLICATE_TRIP_LINES_SQL = (
    "SELECT value, count(*) AS n_rows, count(DISTINCT file_name) AS n_files FROM trip_lines "
    "WHERE len(string_split(value, ',')) = 17 GROUP BY 1 HAVING count(*) >= 2"
)


def unknown_payment_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment texts of well-formed lines that are no known code, with their line counts."""
    return audit.unknown_payment_codes(_lines(spark, tables_dir), payment_types_table(spark, tables_dir))


UNKNOWN_PAYMENT_CODES_SQL = (
    "SELECT string_split(value, ',')[11] AS payment_type, count(*) AS n_lines FROM trip_lines "
    "WHERE len(string_split(value, ',')) = 17 "
    "AND string_split(value, ',')[11] NOT IN (SELECT payment_type FROM payment_types WHERE payment_type IS NOT NULL) "
    "GROUP BY 1"
)


def file_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, well-formed rows, largest line number and re-landed positions."""
    return audit.file_line_audit(_lines(spark, tables_dir))


FILE_LINE_AUDIT_SQL = (
    "SELECT file_name, count(*) AS n_rows, count(*) FILTER (WHERE len(string_split(value, ',')) = 17) AS n_well_formed, "
    "max(line_no) AS max_line_no, (SELECT count(*) FROM (SELECT line_no FROM trip_lines t2 "
    "WHERE t2.file_name = t.file_name GROUP BY line_no HAVING count(*) > 1)) AS n_repeated_positions "
    "FROM trip_lines t GROUP BY file_name"
)


def pickup_hour_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of typed trips whose pickup hour cannot be read, with the verbatim stamp."""
    return audit.pickup_hour_defects(_trips(spark, tables_dir))


PICKUP_HOUR_DEFECTS_SQL = TRIP_VIEWS_SQL + f"SELECT file_name, line_no, pickup_datetime FROM trips WHERE ({HOUR_SQL}) IS NULL"
