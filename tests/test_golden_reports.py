"""Reports on the hand-checked trip lines, with expected rows worked out by hand.

A second file repeats the first line twice.
"""

import pytest

from farelens.plans import trip_queries
from tests.golden import GOLDEN_LINES, lines_frame

REPEATED = GOLDEN_LINES[0]

EXPECTED = {
    "payment_mix_by_type": [("CRD", "Card", 5, 500 / 12), ("CSH", "Cash", 6, 50.0), ("UNK", None, 1, 100 / 12)],
    "unknown_payment_codes": [("UNK", 1)],
    "duplicate_trip_lines": [(REPEATED, 3, 2)],
    "file_line_audit": [("golden.csv", 13, 11, 13, 0), ("second.csv", 2, 2, 2, 0)],
    "cleaning_rule_counts": [("moving", 10, 5), ("paid", 9, 6), ("parsed", 12, 3), ("well_formed", 13, 2)],
    # Card tips are 1, 1, 2, 2, 3 and 40.
    "tip_summary_by_payment": [(False, 6, 49 / 6, 2.0, 1.25, 2.75), (True, 6, 0.0, 0.0, 0.0, 0.0)],
    "tip_summary_by_hour": [(20, 2, 20.5, 20.5, 10.75, 30.25), (23, 3, 2 / 3, 0.0, 0.0, 1.0), (7, 4, 0.5, 0.0, 0.0, 0.5),
                            (8, 2, 1.5, 1.5, 0.75, 2.25)],
    "hourly_profile": [(20, 2, 0, 100.0, 20.5, 110.0), (23, 3, 2, 100 / 3, 2 / 3, 2.0), (7, 4, 3, 25.0, 0.5, 12.5),
                       (8, 2, 1, 50.0, 1.5, 17.5)],
    "daily_card_share": [("2013-01-01", 11, 45.45)],
    "driver_scorecard": [("D1", 5, 5, 2, 7.0, 9.0), ("D2", 1, 1, 1, 3.0, 15.0), ("D3", 2, 2, 2, 3.0, 7.5), ("D4", 2, 0, 0, None, 8.0),
                         ("D5", 1, 1, 1, 1.0, 5.0), ("D6", 1, 0, 0, None, -5.0), ("D9", 1, 0, 0, None, None)],
    "taxi_scorecard": [("M1", 3, 6, 85.0, 85 / 65), ("M2", 2, 2, 220.0, 2.0), ("M3", 1, 1, 10.0, 1.0)],
    "top_drivers_per_minute_by_hour": [(20, "D3", 3.0), (7, "D1", 5.0), (8, "D1", 2.0), (8, "D2", 3.0)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    lines = lines_frame(spark, GOLDEN_LINES).union(lines_frame(spark, [REPEATED] * 2, "second.csv"))
    lines.write.parquet(f"{folder}/trip_lines.parquet")
    codes = spark.createDataFrame([("CSH", "Cash"), ("CRD", "Card")], "payment_type string, description string")
    codes.write.parquet(f"{folder}/payment_types.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, tables, name):
    rows = sorted((tuple(r) for r in getattr(trip_queries, name)(spark, tables).collect()), key=str)
    assert rows == [tuple(pytest.approx(v) if isinstance(v, float) else v for v in row) for row in EXPECTED[name]]
