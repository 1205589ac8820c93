"""Running results over the live feed, as restartable streaming jobs.

Each job is three parts:
  * a state plan: a DataFrame transformation with a keyed aggregation that
    works on a stream (and on a static table, which gives the empty result);
  * a finishing step applied to the complete aggregate after each micro-batch
    (derived percentages, top-k), on the driver-side batch DataFrame;
  * a runner that starts the query with a checkpoint, so a restart resumes
    from the last committed offsets and state.

The aggregate state is keyed (hour, driver, taxi, window), so it grows with
the number of keys, not rows, and is spread over the state store partitions.
The complete result is added as a snapshot after each batch; a replayed batch
adds an identical snapshot under a new run token, and readers take one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.functions import is_cash, round_half_even_2
from farelens.operators import feed as feed_ops
from farelens.operators import stats
from farelens.operators.aggregates import card_pct
from farelens.plans.sql_common import FEED_VIEWS_SQL, round2_sql
from farelens.schema import FEED_SCHEMA
from farelens.streaming.results import new_run_token, read_result, write_batch
from farelens.streaming.sources import read_feed_stream
from farelens.streaming.workspace import new_run_dir

TOP_K = 10
AVAILABLE_NOW = {"availableNow": True}


# --- State plans and finishing steps -----------------------------------------


def card_share_state(feed: DataFrame) -> DataFrame:
    rows = feed_ops.with_feed_hour(feed_ops.feed_parsed(feed))
    return rows.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_cash("payment_type")).alias("n_cash")
    )


def card_share_finish(state: DataFrame) -> DataFrame:
    return state.select("pickup_hour", card_pct(F.col("n_cash"), F.col("n")).alias("card_pct"))


def payment_share_state(feed: DataFrame) -> DataFrame:
    return feed_ops.feed_parsed(feed).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~is_cash("payment_type")).alias("n_card")
    )


def payment_share_finish(state: DataFrame) -> DataFrame:
    card = F.try_divide(F.col("n_card"), F.col("n")) * F.lit(100.0)
    return state.select(
        round_half_even_2(F.lit(100.0) - card).alias("cash_pct"), round_half_even_2(card).alias("card_pct")
    )


def hourly_surcharge_state(feed: DataFrame) -> DataFrame:
    rows = feed_ops.with_feed_hour(feed_ops.feed_moving(feed))
    return rows.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg(F.col("surcharge") / F.col("trip_distance")).alias("surcharge_per_mile"),
    )


def best_hour_finish(state: DataFrame) -> DataFrame:
    return stats.top_k(state.select("pickup_hour", "surcharge_per_mile"), "surcharge_per_mile", 1, ["pickup_hour"])


def top_taxis_state(feed: DataFrame) -> DataFrame:
    """Distinct drivers per taxi: distinct (taxi, driver) pairs are kept as
    de-duplication state, and a count per taxi over them (NULL drivers are
    kept as a pair but not counted)."""
    pairs = feed_ops.feed_paid(feed).where(F.col("medallion").isNotNull()).select("medallion", "hack_license")
    return pairs.dropDuplicates(["medallion", "hack_license"]).groupBy("medallion").agg(
        F.count("hack_license").alias("n_drivers")
    )


def top_taxis_finish(state: DataFrame) -> DataFrame:
    return stats.top_k(state, "n_drivers", TOP_K, ["medallion"])


def driver_per_minute_state(feed: DataFrame) -> DataFrame:
    rows = feed_ops.feed_paid(feed).where(F.col("hack_license").isNotNull())
    rate = F.col("total_amount") / (F.col("trip_time_in_secs") / F.lit(60.0))
    return rows.groupBy("hack_license").agg(F.sum(rate).alias("sum_per_minute"))


def driver_per_minute_finish(state: DataFrame) -> DataFrame:
    return stats.top_k(state, "sum_per_minute", TOP_K, ["hack_license"])


def tip_quantiles_state(feed: DataFrame, rel_error: float = 0.01) -> DataFrame:
    """Count, mean and a quantile sketch of the tip; the sketch has a fixed
    size set by the rank error, whatever the number of rows."""
    rows = feed_ops.feed_parsed(feed)
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("tip_amount").alias("mean_tip"),
        F.percentile_approx("tip_amount", [0.25, 0.5, 0.75], stats.accuracy_for(rel_error)).alias("_q"),
    )


def tip_quantiles_finish(state: DataFrame) -> DataFrame:
    return state.select(
        "n", "mean_tip",
        F.get(F.col("_q"), 0).alias("q1"), F.get(F.col("_q"), 1).alias("median_tip"), F.get(F.col("_q"), 2).alias("q3"),
    )


def _revenue_aggs():
    total = F.col("total_amount")
    good = F.when(total.isNotNull() & ~F.isnan(total), total)
    return [F.count(F.lit(1)).alias("n_trips"), F.coalesce(F.sum(good), F.lit(0.0)).alias("revenue")]


def pickup_window_state(feed: DataFrame, width: str = "1 hour") -> DataFrame:
    """Trips and revenue per calendar hour of pickup; late rows update their
    window whenever they arrive."""
    rows = feed.where(F.col("pickup_datetime").isNotNull())
    return rows.groupBy(F.window("pickup_datetime", width).alias("w")).agg(*_revenue_aggs())


def pickup_window_finish(state: DataFrame) -> DataFrame:
    return state.select(F.col("w.start").alias("window_start"), "n_trips", "revenue")


def watermarked_window_state(feed: DataFrame, lateness: str = "3 hours", width: str = "1 hour") -> DataFrame:
    """Hourly pickup windows, each finalised once the watermark (latest pickup
    seen minus `lateness`) passes its end; rows arriving after that are dropped
    and the window's state is freed."""
    # Watermarks need an instant (TIMESTAMP); the pickup is a wall-clock
    # TIMESTAMP_NTZ. Read the wall clock as UTC, independent of the session
    # time zone, and turn window bounds back into wall-clock values.
    event = F.expr("timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', pickup_datetime))")
    rows = feed.where(F.col("pickup_datetime").isNotNull()).withColumn("_event", event)
    agg = rows.withWatermark("_event", lateness).groupBy(F.window("_event", width).alias("w")).agg(*_revenue_aggs())
    return agg.select(
        F.expr("convert_timezone('UTC', w.start)").alias("window_start"),
        F.expr("convert_timezone('UTC', w.end)").alias("window_end"),
        "n_trips",
        "revenue",
    )


# --- Runners -----------------------------------------------------------------


def _trigger(writer, trigger):
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def run_running_aggregate(state: DataFrame, finish, output_dir: str, checkpoint_dir: str,
                          trigger: dict = None) -> StreamingQuery:
    """Start a complete-mode aggregate that adds its finished result as a new
    snapshot of `output_dir` after every micro-batch (see results.py)."""
    run_token = new_run_token()

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(finish(batch), output_dir, batch_id, run_token)

    writer = state.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, trigger).start()


def run_append(df: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict = None) -> StreamingQuery:
    """Start an append-mode query into a Parquet table with exactly-once commits."""
    writer = df.writeStream.outputMode("append").format("parquet").option("path", output_dir).option(
        "checkpointLocation", checkpoint_dir
    )
    return _trigger(writer, trigger).start()


def _run_to_end(spark: SparkSession, job: str, feed_path: str, state_fn, finish) -> DataFrame:
    """Run a running aggregate over all feed files now present, then read its result."""
    run = new_run_dir(spark, job)
    state = state_fn(read_feed_stream(spark, feed_path))
    run_running_aggregate(state, finish, f"{run}/output", f"{run}/checkpoint").awaitTermination()
    empty = finish(state_fn(spark.createDataFrame([], FEED_SCHEMA)))
    return read_result(spark, f"{run}/output", empty)


def _feed(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/trip_feed.parquet"


def stream_card_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running non-cash percentage per pickup hour of day over the feed."""
    return _run_to_end(spark, "stream_card_share_by_hour", _feed(tables_dir), card_share_state, card_share_finish)


def stream_payment_share_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running overall cash and card percentages over the feed."""
    return _run_to_end(spark, "stream_payment_share_overall", _feed(tables_dir), payment_share_state,
                       payment_share_finish)


def stream_hourly_surcharge_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean surcharge per mile per pickup hour of day over moving feed rows."""
    return _run_to_end(spark, "stream_hourly_surcharge_per_mile", _feed(tables_dir), hourly_surcharge_state,
                       lambda s: s)


def stream_best_hour_surcharge_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running best hour to work: the pickup hour of day with the highest mean surcharge
    per mile over moving feed rows."""
    return _run_to_end(spark, "stream_best_hour_surcharge_per_mile", _feed(tables_dir), hourly_surcharge_state,
                       best_hour_finish)


def stream_top_taxis_by_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running top ten taxis by distinct drivers on paid feed rows."""
    return _run_to_end(spark, "stream_top_taxis_by_drivers", _feed(tables_dir), top_taxis_state, top_taxis_finish)


def stream_driver_per_minute_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running top ten drivers by summed money per minute on paid feed rows."""
    return _run_to_end(spark, "stream_driver_per_minute_sum", _feed(tables_dir), driver_per_minute_state,
                       driver_per_minute_finish)


def stream_tip_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running tip count, mean and estimated quartiles (1% rank error) over the feed."""
    return _run_to_end(spark, "stream_tip_quantiles_approx", _feed(tables_dir), tip_quantiles_state,
                       tip_quantiles_finish)


def stream_pickup_hour_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per calendar hour of pickup, late arrivals included."""
    return _run_to_end(spark, "stream_pickup_hour_windows", _feed(tables_dir), pickup_window_state,
                       pickup_window_finish)


def run_watermarked_windows(spark: SparkSession, feed_path: str, output_dir: str, checkpoint_dir: str,
                            lateness: str = "3 hours", max_files_per_trigger: int = None,
                            trigger: dict = None) -> StreamingQuery:
    """Start the finalised-window job: closed windows are appended once."""
    feed = read_feed_stream(spark, feed_path, max_files_per_trigger)
    return run_append(watermarked_window_state(feed, lateness), output_dir, checkpoint_dir, trigger)


def stream_pickup_hour_windows_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly pickup windows closed by a three-hour lateness allowance."""
    run = new_run_dir(spark, "stream_pickup_hour_windows_watermarked")
    run_watermarked_windows(spark, _feed(tables_dir), f"{run}/output", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/output")


# --- Reference SQL of the final results ------------------------------------

STREAM_CARD_SHARE_BY_HOUR_SQL = FEED_VIEWS_SQL + (
    "SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, "
    + round2_sql("(1 - count(*) FILTER (WHERE payment_type = 'CSH') / count(*)) * 100")
    + " AS card_pct FROM fparsed WHERE pickup_datetime IS NOT NULL GROUP BY 1"
)

STREAM_PAYMENT_SHARE_OVERALL_SQL = FEED_VIEWS_SQL + (
    f"SELECT {round2_sql('100 - p')} AS cash_pct, {round2_sql('p')} AS card_pct FROM ("
    "SELECT count(*) FILTER (WHERE payment_type IS DISTINCT FROM 'CSH') / nullif(count(*), 0) * 100 AS p FROM fparsed)"
)

STREAM_HOURLY_SURCHARGE_PER_MILE_SQL = FEED_VIEWS_SQL + (
    "SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS n_trips, "
    "avg(surcharge / trip_distance) AS surcharge_per_mile FROM fmoving WHERE pickup_datetime IS NOT NULL GROUP BY 1"
)

STREAM_BEST_HOUR_SURCHARGE_PER_MILE_SQL = (
    f"SELECT pickup_hour, surcharge_per_mile FROM ({STREAM_HOURLY_SURCHARGE_PER_MILE_SQL}) ORDER BY 2 DESC, 1 LIMIT 1"
)

STREAM_TOP_TAXIS_BY_DRIVERS_SQL = FEED_VIEWS_SQL + (
    "SELECT medallion, count(DISTINCT hack_license) AS n_drivers FROM fpaid WHERE medallion IS NOT NULL "
    "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)

STREAM_DRIVER_PER_MINUTE_SUM_SQL = FEED_VIEWS_SQL + (
    "SELECT hack_license, sum(total_amount / (trip_time_in_secs / 60)) AS sum_per_minute FROM fpaid "
    "WHERE hack_license IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)

STREAM_PICKUP_HOUR_WINDOWS_SQL = (
    "SELECT date_trunc('hour', pickup_datetime) AS window_start, count(*) AS n_trips, "
    "coalesce(sum(total_amount) FILTER (WHERE NOT isnan(total_amount)), 0) AS revenue "
    "FROM trip_feed WHERE pickup_datetime IS NOT NULL GROUP BY 1"
)
