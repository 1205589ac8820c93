"""Keyed metrics over cleaned trips.

Every aggregate here is a hash aggregation with a partial step in each task
before the shuffle, so a hot key (one driver on a tenth of all trips) arrives at
its final task as one partial row per task, not as its raw rows. Distinct
counts shuffle the distinct (key, value) pairs after a partial de-duplication.
Keys are compared exactly: case, spaces, no-break spaces and '' are all keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions import is_cash, round_half_even_2
from farelens.operators.halving import halving_fold
from farelens.operators.rates import per_mile, per_minute, surcharge_per_mile


def taxi_driver_pairs(trips: DataFrame) -> DataFrame:
    """Distinct (medallion, hack_license) pairs."""
    return trips.select("medallion", "hack_license").distinct()


def drivers_per_taxi(trips: DataFrame) -> DataFrame:
    """Per medallion: exact distinct drivers and trip rows."""
    return trips.groupBy("medallion").agg(
        F.count_distinct("hack_license").alias("n_drivers"),
        F.count(F.lit(1)).alias("n_trips"),
    )


def taxis_per_driver(trips: DataFrame) -> DataFrame:
    """Per hack_license: exact distinct medallions."""
    return trips.groupBy("hack_license").agg(F.count_distinct("medallion").alias("n_taxis"))


def approx_distinct(col, lg_k: int = 12) -> F.Column:
    """Estimated distinct count of a column from a mergeable HLL sketch.

    The sketch has 2**lg_k buckets (relative error about 1.04 / sqrt(2**lg_k):
    1.6% at 12, 0.8% at 14) and is held as one binary value per group, so its
    memory is fixed by lg_k whatever the number of values, and small counts are
    exact. It merges across tasks, so it aggregates partially before shuffles.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_drivers_per_taxi(trips: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per medallion: an estimate of distinct drivers from an HLL sketch."""
    return trips.groupBy("medallion").agg(approx_distinct("hack_license", lg_k).alias("n_drivers_est"))


def trips_per_taxi(trips: DataFrame) -> DataFrame:
    """Per medallion: number of trip rows, repeats counted."""
    return trips.groupBy("medallion").agg(F.count(F.lit(1)).alias("n_trips"))


def driver_per_minute(trips: DataFrame) -> DataFrame:
    """Per driver: count, sum and mean of per-trip money per minute."""
    rate = per_minute()
    return (
        trips.where(F.col("trip_time_in_secs") > 0)
        .groupBy("hack_license")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.sum(rate).alias("sum_per_minute"),
            F.avg(rate).alias("mean_per_minute"),
        )
    )


def driver_per_minute_score(trips: DataFrame, agg: str = "sum") -> DataFrame:
    """Per driver: the sum (agg='sum') or the mean (agg='mean') of per-minute money."""
    if agg not in ("sum", "mean"):
        raise ValueError(f"agg must be 'sum' or 'mean', not {agg!r}")
    fn = F.sum if agg == "sum" else F.avg
    return (
        trips.where(F.col("trip_time_in_secs") > 0)
        .groupBy("hack_license")
        .agg(fn(per_minute()).alias(f"{agg}_per_minute"))
    )


def driver_per_mile(trips: DataFrame, agg: str = "mean") -> DataFrame:
    """Per driver, over trips of positive distance: the mean money per mile
    (agg='mean'), or its pairwise-halving fold acc = (acc + r) / 2 over the
    driver's trips in pickup-text order, ties by rate (agg='halving')."""
    rows = trips.where(F.col("trip_distance") > 0).withColumn("per_mile", per_mile())
    if agg == "mean":
        return rows.groupBy("hack_license").agg(F.avg("per_mile").alias("mean_per_mile"))
    if agg == "halving":
        return halving_fold(rows, "hack_license", ["pickup_datetime"], "per_mile", "halving_per_mile")
    raise ValueError(f"agg must be 'mean' or 'halving', not {agg!r}")


def hourly_surcharge_per_mile(trips: DataFrame) -> DataFrame:
    """Per pickup hour: trips and mean surcharge per mile (a mean of ratios).

    Expects moving trips with a pickup_hour column.
    """
    return trips.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg(surcharge_per_mile()).alias("surcharge_per_mile"),
    )


def card_pct(n_cash, n) -> F.Column:
    """(1 - cash / n) * 100, rounded to two decimals half-to-even."""
    return round_half_even_2((F.lit(1.0) - F.try_divide(n_cash, n)) * F.lit(100.0))


def card_share_by_hour(trips: DataFrame) -> DataFrame:
    """Per pickup hour: percentage of trips not paid in cash, two decimals.

    Expects trips with a pickup_hour column.
    """
    return trips.groupBy("pickup_hour").agg(
        card_pct(F.count_if(is_cash("payment_type")), F.count(F.lit(1))).alias("card_pct")
    )


def payment_share_overall(trips: DataFrame) -> DataFrame:
    """Cash and card percentages of all trips, two decimals; one row.

    card = non-cash / n * 100 and cash = 100 - card, both rounded after the
    subtraction. No trips gives one row of NULLs.
    """
    shares = trips.agg(
        (F.try_divide(F.count_if(~is_cash("payment_type")), F.count(F.lit(1))) * F.lit(100.0)).alias("_card")
    )
    return shares.select(
        round_half_even_2(F.lit(100.0) - F.col("_card")).alias("cash_pct"),
        round_half_even_2(F.col("_card")).alias("card_pct"),
    )
