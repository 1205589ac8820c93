"""The saved report lines use Python's text forms of values."""

import pytest
from pyspark.sql import functions as F

from farelens.plans.reports import outlier_list_line, pair_lines, tip_summary_lines


@pytest.mark.parametrize(
    "value",
    [200.0, -10.0, 0.0, -0.0, 33.33, 1e-05, 0.0001, 1e16, 9999999999999998.0, 2e23, 0.1 + 0.2, 1.5e-300, 123456789.125],
)
def test_float_text_is_python_repr(spark, value):
    df = spark.createDataFrame([("k", value)], "k string, v double")
    got = pair_lines(df, "k", "v", float_value=True).collect()[0].value
    assert got == f"('k', {value!r})"


# Made-up keys, including ones with quotes, control characters and a no-break space.
@pytest.mark.parametrize(
    "key",
    ["1DF7D8D6", "a'b", 'a"b', "a'b\"c", "tab\there", "nbsp\u00a0", "back\\slash", "", " lead", "cr\r"],
)
def test_key_text_is_python_repr(spark, key):
    df = spark.createDataFrame([(key, 3)], "k string, n bigint")
    got = pair_lines(df, "k", "n").collect()[0].value
    assert got == f"({key!r}, 3)"


def test_lines_are_numbered_by_descending_value(spark):
    df = spark.createDataFrame([("b", 2), ("a", 5), ("c", 2)], "k string, n bigint")
    got = [tuple(r) for r in pair_lines(df, "k", "n").collect()]
    assert sorted(got) == [(1, "('a', 5)"), (2, "('b', 2)"), (3, "('c', 2)")]


def test_tip_summary_lines(spark):
    df = spark.createDataFrame([(4.9, 1.0, 0.0, 2.5e-05)], "mean_tip double, median_tip double, q1 double, q3 double")
    got = sorted(tuple(r) for r in tip_summary_lines(df).collect())
    assert got == [(1, "Mean Tip: 4.9"), (2, "Median Tip: 1.0"), (3, "Q1: 0.0"), (4, "Q3: 2.5e-05")]


def test_outlier_line(spark):
    df = spark.createDataFrame([(200.0,), (-10.0,), (1e16,)], "total_amount double")
    assert outlier_list_line(df, "total_amount").collect()[0].value == "Top 10 Outliers: [1e+16, 200.0, -10.0]"
    empty = df.where(F.lit(False))
    assert outlier_list_line(empty, "total_amount").collect()[0].value == "Top 10 Outliers: []"
