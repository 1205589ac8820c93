"""Operators over the typed live feed (trip_feed).

The feed's numbers are already DOUBLEs, but they can be NULL or NaN. The
feed rules treat both as failing, and Spark's comparisons treat NaN as larger
than every number, so each rule tests for NaN explicitly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators.audit import unpivot
from farelens.schema import TRIP_FIELDS


def number(c: str) -> Column:
    """True when the column holds a number: not NULL and not NaN."""
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col)


def positive(c: str) -> Column:
    col = F.col(c)
    return number(c) & (col > 0)


def feed_parsed_rule() -> Column:
    """Distance, surcharge, tip and total are numbers (neither NULL nor NaN)."""
    return number("trip_distance") & number("surcharge") & number("tip_amount") & number("total_amount")


def feed_paid_rule() -> Column:
    """Duration > 60 s, distance, fare and total > 0; NULL or NaN fails."""
    secs = F.col("trip_time_in_secs")
    return (
        secs.isNotNull() & (secs > 60) & positive("trip_distance")
        & positive("fare_amount") & positive("total_amount")
    )


def feed_moving_rule() -> Column:
    """Distance > 0 and surcharge >= 0; NULL or NaN fails."""
    return positive("trip_distance") & number("surcharge") & (F.col("surcharge") >= 0)


def feed_parsed(feed: DataFrame) -> DataFrame:
    return feed.where(feed_parsed_rule())


def feed_paid(feed: DataFrame) -> DataFrame:
    return feed.where(feed_paid_rule())


def feed_moving(feed: DataFrame) -> DataFrame:
    return feed.where(feed_moving_rule())


def feed_per_mile_rows(feed: DataFrame) -> DataFrame:
    """Parsed feed rows of positive distance with a driver, and their per_mile."""
    return feed.where(
        number("surcharge") & number("tip_amount") & number("total_amount")
        & positive("trip_distance") & F.col("hack_license").isNotNull()
    ).withColumn("per_mile", F.col("total_amount") / F.col("trip_distance"))


def with_feed_hour(feed: DataFrame) -> DataFrame:
    """Add pickup_hour (0-23, all dates pooled); rows without a pickup are dropped."""
    return feed.where(F.col("pickup_datetime").isNotNull()).withColumn(
        "pickup_hour", F.hour("pickup_datetime")
    )


def late_rows(feed: DataFrame, max_lateness_seconds: float = 3600.0) -> DataFrame:
    """Rows that arrived more than `max_lateness_seconds` after their dropoff.

    Lateness is received_at - dropoff_datetime in seconds with microsecond
    fraction; it may be negative. Rows without a dropoff are excluded.
    """
    # Both stamps are wall-clock values; their difference needs no time zone.
    micros = F.expr("timestampdiff(MICROSECOND, dropoff_datetime, received_at)")
    return (
        feed.where(F.col("dropoff_datetime").isNotNull())
        .select("feed_offset", (micros / F.lit(1e6)).alias("lateness_seconds"))
        .where(F.col("lateness_seconds") > F.lit(float(max_lateness_seconds)))
    )


def quality_profile(feed: DataFrame) -> DataFrame:
    """Per trip column: NULLs, NaNs, negatives, zeros and empty strings.

    All counts come from one aggregate over one scan; the result has one row
    per trip column (17 rows), in table order.
    """
    types = {f.name: f.dataType for f in feed.schema.fields}
    zero = F.lit(0).cast("long")
    aggs = []
    for name in TRIP_FIELDS:
        c = F.col(name)
        dt = types[name]
        numeric = isinstance(dt, T.NumericType)
        aggs += [
            F.count_if(c.isNull()).alias(f"{name}__n_null"),
            (F.count_if(F.isnan(c)) if isinstance(dt, (T.DoubleType, T.FloatType)) else zero).alias(f"{name}__n_nan"),
            (F.count_if(c < 0) if numeric else zero).alias(f"{name}__n_negative"),
            (F.count_if(c == 0) if numeric else zero).alias(f"{name}__n_zero"),
            (F.count_if(c == F.lit("")) if isinstance(dt, T.StringType) else zero).alias(f"{name}__n_empty"),
        ]
    return unpivot(feed.agg(*aggs), TRIP_FIELDS, "column_name", ["n_null", "n_nan", "n_negative", "n_zero", "n_empty"])

