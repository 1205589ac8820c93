"""Spans of time that belong together, such as the working shifts of drivers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.places import HOUR, from_micros, to_micros


def merge_spans(rows: DataFrame, keys: list, gap_hours: float = 0.0, sums=()) -> DataFrame:
    """Merge spans (span_start, span_end, in microseconds) of the same `keys` unless one
    starts more than the gap after the latest end of all earlier ones. The columns `sums`
    are added up."""
    earlier = Window.partitionBy(*keys).orderBy("span_start", "span_end")
    pause = F.col("span_start") - F.max("span_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(pause <= int(gap_hours * HOUR), 0).otherwise(1)
    numbered = rows.withColumn("opens", opens).withColumn("span", F.sum("opens").over(earlier))
    return numbered.groupBy(*keys, "span").agg(
        F.min("span_start").alias("span_start"), F.max("span_end").alias("span_end"), *[F.sum(c).alias(c) for c in sums]
    ).drop("span")


def driver_shifts(trips: DataFrame, gap_hours: float = 4.0) -> DataFrame:
    """One row per driver and shift, with its trips, revenue and revenue per hour.

    A trip opens a new shift if it starts more than `gap_hours` after the latest
    dropoff among the driver's earlier trips. Trips are first merged within each
    driver's clock hour and then across hours, so a driver with a large share of all
    trips is spread over many tasks.
    """
    spans = trips.select(
        "hack_license", to_micros("pickup_datetime").alias("span_start"), to_micros("dropoff_datetime").alias("span_end"),
        F.lit(1).cast("bigint").alias("n_trips"), F.col("total_amount").alias("revenue"),
    ).withColumn("hour", F.floor(F.col("span_start") / HOUR))
    sums = ("n_trips", "revenue")
    shifts = merge_spans(merge_spans(spans, ["hack_license", "hour"], gap_hours, sums), ["hack_license"], gap_hours, sums)
    hours = (F.col("span_end") - F.col("span_start")) / HOUR
    return shifts.select(
        "hack_license", from_micros("span_start").alias("shift_start"), from_micros("span_end").alias("shift_end"),
        "n_trips", "revenue", (F.col("revenue") / hours).alias("revenue_per_hour"),
    )
