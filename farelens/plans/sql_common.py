"""Shared DuckDB SQL fragments for the reference SQL of the trip queries.

The reference SQL restates each query's result in plain SQL over the same
tables (registered as views named trip_lines, trip_feed, payment_types), as an
independent check of the DataFrame plans. TRIP_VIEWS_SQL opens a WITH clause
that types the raw lines and defines the cleaning rules; a query appends its
own SELECT.
"""

from farelens.schema import TEXT_FIELDS, TRIP_FIELDS

_WS = r"[ \t\n\x0B\f\r]"
_NUMBER = rf"^{_WS}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_WS}*$"
_HOUR = rf"^{_WS}*([+-]?[0-9]+){_WS}*$"


def _number_sql(expr: str) -> str:
    d = f"TRY_CAST(regexp_extract({expr}, '{_NUMBER}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({d}) THEN {d} END"


def _field_sql(i: int, name: str) -> str:
    piece = f"f[{i + 1}]"
    return f"{piece if name in TEXT_FIELDS else _number_sql(piece)} AS {name}"


HOUR_SQL = (
    "CASE WHEN TRY_CAST(regexp_extract(split_part(split_part(pickup_datetime, ' ', 2), ':', 1), "
    f"'{_HOUR}', 1) AS INTEGER) >= 0 THEN TRY_CAST(regexp_extract(split_part(split_part("
    f"pickup_datetime, ' ', 2), ':', 1), '{_HOUR}', 1) AS INTEGER) END"
)

STAMP_DATE_SQL = (
    "CASE WHEN regexp_matches(pickup_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') "
    "AND left(pickup_datetime, 4) <> '0000' THEN TRY_CAST(left(pickup_datetime, 10) AS DATE) END"
)

# Opens a WITH clause: trips (typed well-formed lines), hours (trips with a
# readable pickup_hour), paid, moving and parsed.
TRIP_VIEWS_SQL = (
    "WITH split_lines AS (SELECT file_name, line_no, value, string_split(value, ',') AS f FROM trip_lines),\n"
    "trips AS (SELECT file_name, line_no, "
    + ", ".join(_field_sql(i, n) for i, n in enumerate(TRIP_FIELDS))
    + " FROM split_lines WHERE len(f) = 17),\n"
    f"hours AS (SELECT * FROM (SELECT *, {HOUR_SQL} AS pickup_hour FROM trips) WHERE pickup_hour IS NOT NULL),\n"
    "paid AS (SELECT * FROM trips WHERE trip_time_in_secs > 60 AND trip_distance > 0 "
    "AND fare_amount > 0 AND total_amount > 0),\n"
    "moving AS (SELECT * FROM trips WHERE trip_distance > 0 AND surcharge >= 0),\n"
    "parsed AS (SELECT * FROM trips WHERE trip_distance IS NOT NULL AND surcharge IS NOT NULL "
    "AND tip_amount IS NOT NULL AND total_amount IS NOT NULL)\n"
)

# Opens a WITH clause over the feed: fparsed, fpaid and fmoving rows.
FEED_VIEWS_SQL = (
    "WITH fparsed AS (SELECT * FROM trip_feed WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance) "
    "AND surcharge IS NOT NULL AND NOT isnan(surcharge) AND tip_amount IS NOT NULL AND NOT isnan(tip_amount) "
    "AND total_amount IS NOT NULL AND NOT isnan(total_amount)),\n"
    "fpaid AS (SELECT * FROM trip_feed WHERE trip_time_in_secs > 60 AND trip_distance > 0 AND NOT isnan(trip_distance) "
    "AND fare_amount > 0 AND NOT isnan(fare_amount) AND total_amount > 0 AND NOT isnan(total_amount)),\n"
    "fmoving AS (SELECT * FROM trip_feed WHERE trip_distance > 0 AND NOT isnan(trip_distance) "
    "AND surcharge >= 0 AND NOT isnan(surcharge))\n"
)

# Two-decimal, half-to-even rounding of the exact double.
def round2_sql(expr: str) -> str:
    return f"CAST(printf('%.2f', {expr}) AS DOUBLE)"
