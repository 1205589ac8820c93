"""Saved reports read back equal the report lines built in Spark."""

from collections import Counter, defaultdict

from farelens.plans import reports, saved_reports, trip_queries


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_saved_top_taxis(spark, sf001):
    assert rows(saved_reports.saved_top_taxis_report(spark, sf001)) == rows(reports.top_taxis_report_lines(spark, sf001))


def test_saved_tip_summary(spark, sf001):
    assert rows(saved_reports.saved_tip_summary_report(spark, sf001)) == rows(reports.tip_summary_report_lines(spark, sf001))


def test_saved_outliers(spark, sf001):
    saved = rows(saved_reports.saved_outlier_report(spark, sf001))
    expected = reports.outlier_list_line(trip_queries.top_total_outliers_approx(spark, sf001), "total_amount")
    assert saved == [(1, expected.collect()[0].value)]


def test_landed_lines_are_all_lines_numbered_per_file(spark, sf001):
    found = saved_reports.landed_trip_lines(spark, sf001).collect()
    table = spark.read.parquet(f"{sf001}/trip_lines.parquet").select("value").collect()
    assert Counter(r.value for r in found) == Counter(r.value for r in table)
    numbers = defaultdict(list)
    for row in found:
        numbers[row.file_name].append(row.line_no)
    assert all(sorted(n) == list(range(1, len(n) + 1)) for n in numbers.values())
