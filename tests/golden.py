"""A small hand-checked trip file. All trips are made up for the tests.

Lines 1-3: one driver with three trips, so sum, mean and halving differ.
Line 4: unused fields empty. Line 5: UNK counts as card. Line 6: high outlier.
Line 7: exactly 60 seconds. Line 8: zero distance. Line 9: no readable hour.
Line 10: negative amounts, a low outlier. Lines 11 and 12: 16 and 18 fields.
Line 13: the distance is not a number.
"""

GOLDEN_LINES = [
    "M1,D1,2013-01-01 07:00:00,2013-01-01 07:10:00,600,2,0,0,0,0,CSH,9,0.5,0.5,0,0,10",
    "M1,D1,2013-01-01 07:20:00,2013-01-01 07:30:00,600,2,0,0,0,0,CRD,17,0.5,0.5,2,0,20",
    "M2,D1,2013-01-01 08:00:00,2013-01-01 08:10:00,600,1,0,0,0,0,CRD,16.5,0,0.5,3,0,20",
    "M1,D2,2013-01-01 08:30:00,2013-01-01 08:35:00,300,1,,,,,CSH,14.5,0,0.5,0,0,15",
    "M1,D3,2013-01-01 20:00:00,2013-01-01 20:20:00,1200,4,0,0,0,0,UNK,17.5,1,0.5,1,0,20",
    "M2,D3,2013-01-01 20:30:00,2013-01-01 22:10:00,6000,20,0,0,0,0,CRD,158.5,1,0.5,40,0,200",
    "M3,D4,2013-01-01 23:00:00,2013-01-01 23:01:00,60,0.5,0,0,0,0,CSH,3,0.5,0.5,0,0,4",
    "M3,D4,2013-01-01 23:10:00,2013-01-01 23:12:00,120,0,0,0,0,0,CRD,9,0.5,0.5,2,0,12",
    "M3,D5,junk,junk,600,2,0,0,0,0,CRD,8.5,0,0.5,1,0,10",
    "M4,D6,2013-01-01 23:20:00,2013-01-01 23:30:00,600,2,0,0,0,0,CSH,-9,-0.5,-0.5,0,0,-10",
    "M9,D9,2013-01-01 09:00:00,2013-01-01 09:10:00,600,2,0,0,0,0,CSH,9,0.5,0.5,0,0",
    "M9,D9,2013-01-01 09:00:00,2013-01-01 09:10:00,600,2,0,0,0,0,CSH,9,0.5,0.5,0,0,10,",
    "M9,D9,2013-01-01 09:00:00,2013-01-01 09:10:00,600,abc,0,0,0,0,CSH,9,0.5,0.5,0,0,10",
]


def lines_frame(spark, lines, file_name="golden.csv"):
    rows = [(file_name, i + 1, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def trip_line(**overrides):
    """Line 1 of the golden file with some fields replaced."""
    from farelens.schema import TRIP_FIELDS

    fields = GOLDEN_LINES[0].split(",")
    for name, value in overrides.items():
        fields[TRIP_FIELDS.index(name)] = value
    return ",".join(fields)
