"""Text files written and read back, to check sources and sinks end to end.

The report queries run a question over the tables, save its report with the sink the
file jobs use (one part file, refusing to overwrite) into a fresh folder under
the session's shared checkpoint folder, and return the saved lines as read
back from storage with the text source: line_no and value.
"""

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import cleaning
from farelens.plans import questions
from farelens.sinks import write_list_report, write_pairs, write_summary_report
from farelens.sources import read_text_lines, trip_lines_table
from farelens.streaming.workspace import new_run_dir


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.typed_trips(trip_lines_table(spark, tables_dir))


def _read_back(spark: SparkSession, folder: str) -> DataFrame:
    return read_text_lines(spark, f"{folder}/part-*").select("line_no", "value")


def saved_top_taxis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ('medallion', n) lines of the top-taxis report, as saved."""
    folder = new_run_dir(spark, "saved_top_taxis_report")
    write_pairs(questions.top_taxis_by_drivers(_trips(spark, tables_dir)), folder, "medallion", "n_drivers")
    return _read_back(spark, folder)


def saved_tip_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four tip-statistics lines, as saved."""
    folder = new_run_dir(spark, "saved_tip_summary_report")
    write_summary_report(questions.tip_summary(_trips(spark, tables_dir)), folder)
    return _read_back(spark, folder)


def saved_outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'Top 10 Outliers: [...]' line of the saved outlier report (sketch
    quartiles of total_amount, as the outlier job saves it)."""
    folder = new_run_dir(spark, "saved_outlier_report")
    top = questions.top_outliers(_trips(spark, tables_dir), "total_amount", exact=False)
    write_list_report(top, "total_amount", folder)
    return _read_back(spark, folder)


def landed_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip line as a trip job receives it: landed in bzip2 text files, one for each
    task, and read from them with file names and line numbers."""
    folder = f"{new_run_dir(spark, 'landed_trip_lines')}/landed"
    lines = trip_lines_table(spark, tables_dir).select("value")
    lines.write.option("compression", "bzip2").option("lineSep", "\n").text(folder)
    return read_text_lines(spark, folder)
