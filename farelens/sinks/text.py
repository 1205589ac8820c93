"""Text report writers: one part file of lines, refusing to overwrite.

Reports are small results (a top-k list, one line per hour, four summary
lines), so each is written as a single part file in line order. The default
save mode fails when the output folder already exists.
"""

from pyspark.sql import DataFrame

from farelens.plans.reports import outlier_list_line, pair_lines, tip_summary_lines


def write_lines(lines: DataFrame, path: str, order_by=None, mode: str = "errorifexists") -> None:
    """Write the `value` column as one text part file, sorted by `order_by`."""
    out = lines.coalesce(1)
    if order_by:
        out = out.sortWithinPartitions(*([order_by] if isinstance(order_by, str) else order_by))
    out.select("value").write.mode(mode).text(path)


def write_pairs(ranked: DataFrame, path: str, key: str, value: str, quote_key: bool = True,
                float_value: bool = False, mode: str = "errorifexists") -> None:
    """Write "('key', value)" lines, largest value first."""
    lines = pair_lines(ranked, key, value, quote_key=quote_key, float_value=float_value)
    write_lines(lines, path, "line_no", mode)


def write_summary_report(summary: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the four tip-statistics lines of a one-row summary."""
    write_lines(tip_summary_lines(summary), path, "line_no", mode)


def write_list_report(top: DataFrame, col: str, path: str, label: str = "Top 10 Outliers",
                      mode: str = "errorifexists") -> None:
    """Write one 'label: [v1, v2, ...]' line from a top-k result."""
    write_lines(outlier_list_line(top, col, label), path, None, mode)
