"""Record layouts.

A trip line holds 17 comma-separated fields in a fixed order. The same order is
used for the typed trip table, which also carries the line's origin
(file_name, line_no) so every typed row can be traced back to its raw line.
"""

from pyspark.sql import types as T

# The 17 trip fields, in the order they appear on a line.
TRIP_FIELDS = [
    "medallion",
    "hack_license",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_time_in_secs",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "payment_type",
    "fare_amount",
    "surcharge",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
]

# Fields kept as verbatim text; all others are numbers.
TEXT_FIELDS = frozenset(
    ["medallion", "hack_license", "pickup_datetime", "dropoff_datetime", "payment_type"]
)

NUMERIC_FIELDS = [f for f in TRIP_FIELDS if f not in TEXT_FIELDS]

# Money columns and distance, the columns summarised by column statistics.
AMOUNT_FIELDS = [
    "trip_distance",
    "fare_amount",
    "surcharge",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
]

N_TRIP_FIELDS = len(TRIP_FIELDS)

# Raw lines: where a line came from and its text.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# Typed trips parsed from lines.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
    + [
        T.StructField(f, T.StringType() if f in TEXT_FIELDS else T.DoubleType(), True)
        for f in TRIP_FIELDS
    ]
)

# Quarantined lines: the raw line and its field count.
QUARANTINE_SCHEMA = T.StructType(LINE_SCHEMA.fields + [T.StructField("n_fields", T.IntegerType(), True)])

# Typed records of the live feed.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("medallion", T.StringType(), True),
        T.StructField("hack_license", T.StringType(), True),
        T.StructField("pickup_datetime", T.TimestampNTZType(), True),
        T.StructField("dropoff_datetime", T.TimestampNTZType(), True),
        T.StructField("trip_time_in_secs", T.IntegerType(), True),
        T.StructField("trip_distance", T.DoubleType(), True),
        T.StructField("pickup_longitude", T.DoubleType(), True),
        T.StructField("pickup_latitude", T.DoubleType(), True),
        T.StructField("dropoff_longitude", T.DoubleType(), True),
        T.StructField("dropoff_latitude", T.DoubleType(), True),
        T.StructField("payment_type", T.StringType(), True),
        T.StructField("fare_amount", T.DoubleType(), True),
        T.StructField("surcharge", T.DoubleType(), True),
        T.StructField("mta_tax", T.DoubleType(), True),
        T.StructField("tip_amount", T.DoubleType(), True),
        T.StructField("tolls_amount", T.DoubleType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
    ]
)

PAYMENT_TYPES_SCHEMA = T.StructType(
    [
        T.StructField("payment_type", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
    ]
)

# The payment code that means cash. Every other text, including other
# spellings of cash, counts as card.
CASH_CODE = "CSH"
