"""Tip quantiles of any period from small stored summaries of its days.

Each load of landed lines adds one row per pickup date to a summary table: the number of
tips and a quantile sketch of fixed size. Sketches merge without a loss in accuracy, so
any number of days, and of loads for one day, answer as one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions import pickup_date
from farelens.operators.cleaning import parsed_trips, typed_trips
from farelens.sources import trip_lines_table
from farelens.streaming.workspace import new_run_dir

# Sketches of this size are off by about 0.1% of the rank; 1% is promised.
SKETCH_SIZE = 4096


def add_tip_summaries(lines: DataFrame, summary_dir: str) -> None:
    """Summarise the tips of newly landed lines and add them to the table, which is made if
    it is missing. Lines loaded before are not read again. Trips without a readable pickup
    date are left out."""
    trips = parsed_trips(typed_trips(lines)).select(pickup_date("pickup_datetime").alias("pickup_date"), "tip_amount")
    days = trips.where("pickup_date IS NOT NULL").groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("n_trips"), F.kll_sketch_agg_double("tip_amount", SKETCH_SIZE).alias("tips"))
    days.write.mode("append").parquet(summary_dir)


def tip_quantiles(summaries: DataFrame, *period) -> DataFrame:
    """Per `period` (columns over pickup_date; none for all dates) n_trips, and q1, median
    and q3 of the tips, each a tip that occurs."""
    merged = summaries.groupBy(*period).agg(
        F.sum("n_trips").alias("n_trips"), F.kll_merge_agg_double("tips", SKETCH_SIZE).alias("tips"))
    names = [c for c in merged.columns if c != "tips"]
    return merged.select(*names, *[F.kll_sketch_get_quantile_double("tips", F.lit(p)).alias(name)
                                   for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])


def tip_quantiles_for_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip quartiles of every calendar week (from Monday), from stored daily summaries."""
    folder = f"{new_run_dir(spark, 'tip_summaries')}/days"
    add_tip_summaries(trip_lines_table(spark, tables_dir), folder)
    week = F.date_sub("pickup_date", F.weekday("pickup_date")).alias("week_start")
    return tip_quantiles(spark.read.parquet(folder), week)
