"""File-to-file jobs: trip text files in, saved text reports out.

Each job reads plain or compressed text files (a path, folder or glob), drops
lines without exactly 17 fields, applies its own cleaning rule, and saves its
result as one text part file. Output folders are never overwritten: a job
fails if its output folder exists. Each returns the result DataFrame it saved
(and the payment job also returns the overall shares it reports).
"""

from pyspark.sql import DataFrame, SparkSession

from farelens.operators.audit import pickup_hour_defects
from farelens.operators.cleaning import malformed_lines, typed_trips
from farelens.plans import questions
from farelens.plans.reports import hour_lines
from farelens.sinks import write_list_report, write_pairs, write_summary_report
from farelens.sinks.text import write_lines
from farelens.sources import read_text_lines


def _trips(spark: SparkSession, input_path) -> DataFrame:
    # The reports need no line numbers, so the text is scanned once.
    return typed_trips(read_text_lines(spark, input_path, line_numbers=False))


def top_taxis_job(spark: SparkSession, input_path, output_path: str, k: int = 10) -> DataFrame:
    """Save ('medallion', n) lines of the k taxis with the most drivers."""
    top = questions.top_taxis_by_drivers(_trips(spark, input_path), k)
    write_pairs(top, output_path, "medallion", "n_drivers")
    return top


def top_drivers_per_minute_job(spark: SparkSession, input_path, output_path: str, k: int = 10,
                               agg_name: str = "sum") -> DataFrame:
    """Save ('driver', value) lines of the best drivers by money per minute."""
    top = questions.top_drivers_per_minute(_trips(spark, input_path), k, agg_name)
    write_pairs(top, output_path, "hack_license", f"{agg_name}_per_minute", float_value=True)
    return top


def best_hour_job(spark: SparkSession, input_path, output_path: str) -> DataFrame:
    """Save the (hour, surcharge per mile) line of the best hour to work."""
    best = questions.best_hour(_trips(spark, input_path))
    write_pairs(best, output_path, "pickup_hour", "surcharge_per_mile", quote_key=False, float_value=True)
    return best


def payment_mix_job(spark: SparkSession, input_path, output_path: str):
    """Save (hour, card %) lines under payment_by_hour, in hour order;
    return (hourly shares, overall shares)."""
    trips = _trips(spark, input_path)
    hourly = questions.card_share_hourly(trips)
    write_lines(hour_lines(hourly, "card_pct"), f"{output_path}/payment_by_hour", "pickup_hour")
    return hourly, questions.payment_share(trips)


def driver_efficiency_job(spark: SparkSession, input_path, output_path: str, k: int = 10,
                          agg_name: str = "mean") -> DataFrame:
    """Save ('driver', value) lines of the best drivers by money per mile
    under driver_efficiency."""
    top = questions.top_drivers_per_mile(_trips(spark, input_path), k, agg_name)
    write_pairs(top, f"{output_path}/driver_efficiency", "hack_license", f"{agg_name}_per_mile", float_value=True)
    return top


def tip_summary_job(spark: SparkSession, input_path, output_path: str) -> DataFrame:
    """Save the Mean Tip, Median Tip, Q1 and Q3 lines."""
    summary = questions.tip_summary(_trips(spark, input_path))
    write_summary_report(summary, output_path)
    return summary


def outlier_job(spark: SparkSession, input_path, output_path: str, col: str = "total_amount",
                k: int = 10, exact: bool = False) -> DataFrame:
    """Save 'Top 10 Outliers: [...]' under tip_stats. By default it ranks
    total_amount with quartiles from a 1% rank-error sketch (exact=False)."""
    top = questions.top_outliers(_trips(spark, input_path), col, k, exact)
    write_list_report(top, col, f"{output_path}/tip_stats")
    return top


def ingest_job(spark: SparkSession, input_path, trips_path: str, quarantine_path: str,
               hour_defects_path: str = None) -> DataFrame:
    """Write typed trips and the malformed-line quarantine as Parquet tables,
    and optionally the trips whose pickup hour cannot be read. Every line is
    numbered within its file, so each row traces back to its raw line."""
    lines = read_text_lines(spark, input_path)
    trips = typed_trips(lines)
    trips.write.mode("errorifexists").parquet(trips_path)
    malformed_lines(lines).write.mode("errorifexists").parquet(quarantine_path)
    typed = spark.read.parquet(trips_path)
    if hour_defects_path:
        pickup_hour_defects(typed).write.mode("errorifexists").parquet(hour_defects_path)
    return typed
