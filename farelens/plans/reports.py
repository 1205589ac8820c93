"""The text lines the saved reports hold, as DataFrames.

Each saved report is Python's text form of a small result: ('medallion', n)
pairs, (hour, pct) pairs, four labelled tip statistics and one outlier list.
The queries here build those lines from the ranked results; the sinks write
them. Formatting runs only on report-sized results.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.text_repr import float_text, quoted_text
from farelens.plans import trip_queries as tq


def _float(c: str) -> F.Column:
    return F.when(F.col(c).isNotNull(), float_text(F.col(c)))


def pair_lines(ranked: DataFrame, key: str, value: str, quote_key: bool = True,
               float_value: bool = False) -> DataFrame:
    """'(key, value)' lines in descending value order, numbered from 1.

    The ranked input is a top-k result (at most k rows), so the global window
    that numbers the lines runs on those few rows only.
    """
    k = quoted_text(F.col(key)) if quote_key else F.col(key).cast("string")
    v = _float(value) if float_value else F.col(value).cast("string")
    line = F.concat(F.lit("("), k, F.lit(", "), v, F.lit(")"))
    order = Window.orderBy(F.desc(value), F.asc(key))
    return ranked.select(F.row_number().over(order).alias("line_no"), line.alias("value"))


def top_taxis_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """("('medallion', n)" lines of the top-taxis result, largest first."""
    return pair_lines(tq.top_taxis_by_drivers(spark, tables_dir), "medallion", "n_drivers")


def hour_lines(hourly: DataFrame, value: str) -> DataFrame:
    """'(hour, value)' lines of a per-hour result: pickup_hour, value."""
    line = F.concat(F.lit("("), F.col("pickup_hour").cast("string"), F.lit(", "), _float(value), F.lit(")"))
    return hourly.select("pickup_hour", line.alias("value"))


def hourly_card_share_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'(hour, pct)' lines of the hourly card share, one per hour."""
    return hour_lines(tq.card_share_by_hour(spark, tables_dir), "card_pct")


def tip_summary_lines(summary: DataFrame) -> DataFrame:
    """Four lines from a one-row tip summary: Mean Tip, Median Tip, Q1, Q3."""
    labelled = [("Mean Tip: ", "mean_tip"), ("Median Tip: ", "median_tip"), ("Q1: ", "q1"), ("Q3: ", "q3")]
    items = F.array(
        *[
            F.struct(F.lit(i + 1).alias("line_no"), F.concat(F.lit(label), F.coalesce(_float(c), F.lit("None"))).alias("value"))
            for i, (label, c) in enumerate(labelled)
        ]
    )
    return summary.select(F.inline(items))


def tip_summary_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four saved tip-statistics lines: Mean Tip, Median Tip, Q1 and Q3."""
    return tip_summary_lines(tq.tip_summary(spark, tables_dir))


def outlier_list_line(top: DataFrame, col: str, label: str = "Top 10 Outliers") -> DataFrame:
    """One line 'label: [v1, v2, ...]' from a top-k outlier result ('[]' if empty).

    The values are a top-k result, so gathering them into one array gathers
    at most k values.
    """
    texts = top.select(F.col(col).alias("v"), _float(col).alias("t"))
    folded = texts.agg(F.sort_array(F.collect_list(F.struct("v", "t")), asc=False).alias("_items"))
    joined = F.array_join(F.transform(F.col("_items"), lambda s: s["t"]), ", ")
    return folded.select(F.concat(F.lit(f"{label}: ["), F.coalesce(joined, F.lit("")), F.lit("]")).alias("value"))


def outlier_report_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved 'Top 10 Outliers: [...]' line of the exact total_amount outliers."""
    return outlier_list_line(tq.top_total_outliers_exact(spark, tables_dir), "total_amount")
