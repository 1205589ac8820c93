"""Per-trip projections: pickup hour, money per minute and per mile, surcharge
per mile and the cash flag. All are null-safe column arithmetic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions import is_cash, pickup_hour


def per_minute() -> F.Column:
    """total_amount / (trip_time_in_secs / 60) for positive durations, else NULL."""
    secs = F.col("trip_time_in_secs")
    return F.when(secs > 0, F.col("total_amount") / (secs / F.lit(60.0)))


def per_mile() -> F.Column:
    """total_amount / trip_distance for positive distances, else NULL; may be negative."""
    dist = F.col("trip_distance")
    return F.when(dist > 0, F.col("total_amount") / dist)


def surcharge_per_mile() -> F.Column:
    """surcharge / trip_distance for positive distances, else NULL."""
    dist = F.col("trip_distance")
    return F.when(dist > 0, F.col("surcharge") / dist)


def with_pickup_hour(trips: DataFrame) -> DataFrame:
    """Add pickup_hour and drop trips whose hour cannot be read."""
    return trips.withColumn("pickup_hour", pickup_hour("pickup_datetime")).where(
        F.col("pickup_hour").isNotNull()
    )


def with_per_minute(trips: DataFrame) -> DataFrame:
    """Keep trips of positive duration and add per_minute."""
    return trips.where(F.col("trip_time_in_secs") > 0).withColumn("per_minute", per_minute())


def with_per_mile(trips: DataFrame) -> DataFrame:
    """Keep trips of positive distance and add per_mile."""
    return trips.where(F.col("trip_distance") > 0).withColumn("per_mile", per_mile())


def with_surcharge_per_mile(trips: DataFrame) -> DataFrame:
    """Add the surcharge per mile (the 'profit ratio' of the best-hour job)."""
    return trips.withColumn("surcharge_per_mile", surcharge_per_mile())


def with_is_cash(trips: DataFrame) -> DataFrame:
    """Add is_cash: payment text exactly CSH. csh, 'CSH ' and '' are card."""
    return trips.withColumn("is_cash", is_cash("payment_type"))


def trip_rates(trips: DataFrame) -> DataFrame:
    """Every rate of every typed trip, one row per trip."""
    return trips.select(
        "file_name",
        "line_no",
        per_minute().alias("per_minute"),
        per_mile().alias("per_mile"),
        surcharge_per_mile().alias("surcharge_per_mile"),
        is_cash("payment_type").alias("is_cash"),
    )
