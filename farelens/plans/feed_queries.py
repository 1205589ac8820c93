"""Batch queries over the typed live feed (trip_feed), one per question.

The feed carries typed values, so no parsing is needed, but NULL and NaN both
fail the feed rules. Redeliveries count like any other row here; the streaming
de-duplication job removes them when a clean table is wanted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import feed as feed_ops
from farelens.operators import stats
from farelens.plans.sql_common import FEED_VIEWS_SQL
from farelens.schema import TRIP_FIELDS
from farelens.sources import trip_feed_table

TOP_K = 10


def feed_tip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip mean, median and quartiles (interpolated) over parsed feed rows."""
    rows = feed_ops.feed_parsed(trip_feed_table(spark, tables_dir))
    return stats.mean_and_quartiles(rows, "tip_amount").select(
        F.col("mean").alias("mean_tip"), F.col("median").alias("median_tip"), "q1", "q3"
    )


FEED_TIP_SUMMARY_SQL = FEED_VIEWS_SQL + (
    "SELECT avg(tip_amount) AS mean_tip, quantile_cont(tip_amount, 0.5) AS median_tip, "
    "quantile_cont(tip_amount, 0.25) AS q1, quantile_cont(tip_amount, 0.75) AS q3 FROM fparsed"
)


def feed_top_drivers_per_mile_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten drivers with the highest mean money per mile over the typed feed."""
    rows = feed_ops.feed_per_mile_rows(trip_feed_table(spark, tables_dir))
    means = rows.groupBy("hack_license").agg(F.avg("per_mile").alias("mean_per_mile"))
    return stats.top_k(means, "mean_per_mile", TOP_K, ["hack_license"])


FEED_TOP_DRIVERS_PER_MILE_MEAN_SQL = FEED_VIEWS_SQL + (
    "SELECT hack_license, avg(total_amount / trip_distance) AS mean_per_mile FROM trip_feed "
    "WHERE surcharge IS NOT NULL AND NOT isnan(surcharge) AND tip_amount IS NOT NULL AND NOT isnan(tip_amount) "
    "AND total_amount IS NOT NULL AND NOT isnan(total_amount) AND trip_distance > 0 AND NOT isnan(trip_distance) "
    "AND hack_license IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)


def feed_top_total_outliers_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten largest IQR outliers of total_amount over the typed feed, exact quartiles."""
    return stats.top_exact_outliers(feed_ops.feed_parsed(trip_feed_table(spark, tables_dir)), "total_amount", TOP_K)


FEED_TOP_TOTAL_OUTLIERS_EXACT_SQL = FEED_VIEWS_SQL + (
    ", f AS (SELECT quantile_disc(total_amount, 0.25) AS q1, quantile_disc(total_amount, 0.75) AS q3 FROM fparsed) "
    "SELECT total_amount FROM fparsed, f WHERE total_amount < q1 - 1.5 * (q3 - q1) "
    "OR total_amount > q3 + 1.5 * (q3 - q1) ORDER BY 1 DESC LIMIT 10"
)


def feed_late_rows(spark: SparkSession, tables_dir: str, max_lateness_seconds: float = 3600.0) -> DataFrame:
    """Feed rows that arrived more than an hour (by default) after dropoff."""
    return feed_ops.late_rows(trip_feed_table(spark, tables_dir), max_lateness_seconds)


FEED_LATE_ROWS_SQL = (
    "SELECT feed_offset, (epoch_us(received_at) - epoch_us(dropoff_datetime)) / 1e6 AS lateness_seconds "
    "FROM trip_feed WHERE dropoff_datetime IS NOT NULL "
    "AND (epoch_us(received_at) - epoch_us(dropoff_datetime)) / 1e6 > 3600"
)


def feed_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip column of the feed: NULLs, NaNs, negatives, zeros and empty strings, for monitoring."""
    return feed_ops.quality_profile(trip_feed_table(spark, tables_dir))


def feed_first_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without redeliveries: per trip, the row with the smallest offset.

    A trip is the 17 trip columns (NULL equals NULL, NaN equals NaN). The
    batch counterpart of the streaming de-duplication; each group is one trip's
    few deliveries, so no group is large.
    """
    feed = trip_feed_table(spark, tables_dir)
    columns = feed.columns
    firsts = feed.groupBy(*TRIP_FIELDS).agg(F.min_by(F.struct(*columns), F.col("feed_offset")).alias("_row"))
    return firsts.select("_row.*")


FEED_FIRST_DELIVERIES_SQL = (
    "SELECT * FROM trip_feed QUALIFY row_number() OVER (PARTITION BY "
    + ", ".join(TRIP_FIELDS)
    + " ORDER BY feed_offset) = 1"
)


def feed_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips delivered more than once: first offset, deliveries, and the
    seconds between the first and the last arrival."""
    feed = trip_feed_table(spark, tables_dir)
    spread = F.expr("timestampdiff(MICROSECOND, min(received_at), max(received_at))") / F.lit(1e6)
    return (
        feed.groupBy(*TRIP_FIELDS)
        .agg(
            F.min("feed_offset").alias("first_offset"),
            F.count(F.lit(1)).alias("n_deliveries"),
            spread.alias("redelivery_span_seconds"),
        )
        .where(F.col("n_deliveries") > 1)
        .select("first_offset", "n_deliveries", "redelivery_span_seconds")
    )


FEED_REDELIVERIES_SQL = (
    "SELECT min(feed_offset) AS first_offset, count(*) AS n_deliveries, "
    "(epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS redelivery_span_seconds "
    "FROM trip_feed GROUP BY " + ", ".join(TRIP_FIELDS) + " HAVING count(*) > 1"
)
