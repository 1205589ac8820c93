"""The seven questions of the trip analytics, as DataFrame functions.

Each takes typed trips (from the trip_lines table or from text files) and
applies its own cleaning rule; the rules differ on purpose. The table queries
and the file-to-file jobs both call these, so they always agree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.operators import aggregates as agg
from farelens.operators import cleaning, rates, stats


def top_taxis_by_drivers(trips: DataFrame, k: int = 10) -> DataFrame:
    """Taxis with the most distinct drivers on paid trips: medallion, n_drivers."""
    counts = agg.drivers_per_taxi(cleaning.paid_trips(trips)).select("medallion", "n_drivers")
    return stats.top_k(counts, "n_drivers", k, ["medallion"])


def top_drivers_per_minute(trips: DataFrame, k: int = 10, agg_name: str = "sum") -> DataFrame:
    """Drivers by the sum (default) or mean of per-trip money per minute on paid trips."""
    scores = agg.driver_per_minute_score(cleaning.paid_trips(trips), agg_name)
    return stats.top_k(scores, f"{agg_name}_per_minute", k, ["hack_license"])


def hourly_surcharge(trips: DataFrame) -> DataFrame:
    """Per pickup hour of moving trips: trips and mean surcharge per mile."""
    return agg.hourly_surcharge_per_mile(rates.with_pickup_hour(cleaning.moving_trips(trips)))


def best_hour(trips: DataFrame, k: int = 1) -> DataFrame:
    """The pickup hour(s) with the highest mean surcharge per mile."""
    hourly = hourly_surcharge(trips).select("pickup_hour", "surcharge_per_mile")
    return stats.top_k(hourly, "surcharge_per_mile", k, ["pickup_hour"])


def card_share_hourly(trips: DataFrame) -> DataFrame:
    """Per pickup hour of parsed trips: non-cash percentage, two decimals."""
    return agg.card_share_by_hour(rates.with_pickup_hour(cleaning.parsed_trips(trips)))


def payment_share(trips: DataFrame) -> DataFrame:
    """Overall cash and card percentages of parsed trips (pickup not checked)."""
    return agg.payment_share_overall(cleaning.parsed_trips(trips))


def payment_mix(trips: DataFrame):
    """Both payment results: (per-hour card share, overall cash and card shares)."""
    return card_share_hourly(trips), payment_share(trips)


def top_drivers_per_mile(trips: DataFrame, k: int = 10, agg_name: str = "mean") -> DataFrame:
    """Drivers by mean money per mile, or by its pairwise-halving fold in
    pickup order (agg_name='halving'), over parsed trips of positive distance."""
    scores = agg.driver_per_mile(cleaning.parsed_trips(trips), agg_name)
    return stats.top_k(scores, f"{agg_name}_per_mile", k, ["hack_license"])


def tip_summary(trips: DataFrame) -> DataFrame:
    """Mean, median, q1 and q3 (interpolated) of the tip over parsed trips; one row."""
    return stats.mean_and_quartiles(cleaning.parsed_trips(trips), "tip_amount").select(
        F.col("mean").alias("mean_tip"), F.col("median").alias("median_tip"), "q1", "q3"
    )


def outliers(trips: DataFrame, col: str = "total_amount", exact: bool = True) -> DataFrame:
    """Parsed trips strictly outside the 1.5 IQR fences of `col`, with side."""
    parsed = cleaning.parsed_trips(trips)
    fences = stats.iqr_fences(parsed, col, exact=exact)
    return stats.iqr_outliers(parsed.select("file_name", "line_no", col), col, fences)


def top_outliers(trips: DataFrame, col: str = "total_amount", k: int = 10, exact: bool = False) -> DataFrame:
    """The k largest IQR outliers of `col`, duplicates kept. exact=False takes
    the quartiles from a 1% rank-error sketch, as the saved outlier job does."""
    if exact:
        return stats.top_exact_outliers(cleaning.parsed_trips(trips), col, k)
    return outliers(trips, col, exact=False).select(col).orderBy(F.desc(col)).limit(k)
