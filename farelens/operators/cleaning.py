"""From raw lines to typed trips, and the three cleaning rules.

The jobs deliberately use different rules, and they are not interchangeable:

  paid_trips    duration > 60 s, distance > 0, fare > 0 and total > 0
                (taxi and per-minute rankings)
  moving_trips  distance > 0 and surcharge >= 0 (best hour to work)
  parsed_trips  distance, surcharge, tip and total are numbers; zero and
                negative values stay (payments, per-mile, tip statistics)

A comparison with NULL is not true, so a field that is not a number fails
every rule that tests it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions import field_count, parse_number
from farelens.schema import N_TRIP_FIELDS, TEXT_FIELDS, TRIP_FIELDS


def with_field_count(lines: DataFrame) -> DataFrame:
    """Add n_fields: the pieces of value split at every comma, no quoting."""
    return lines.withColumn("n_fields", field_count("value"))


def drop_malformed(lines: DataFrame) -> DataFrame:
    """Keep lines with exactly 17 fields (header lines pass; their numbers fail later)."""
    return lines.where(field_count("value") == N_TRIP_FIELDS)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: lines whose field count is not 17, with that count.

    Together with typed_trips, every input line lands in exactly one output.
    """
    return (
        with_field_count(lines)
        .where(F.col("n_fields") != N_TRIP_FIELDS)
        .select("file_name", "line_no", "value", "n_fields")
    )


def split_fields(value="value") -> F.Column:
    """The line split at every comma, no quoting, trailing empty fields kept."""
    return F.split(F.col(value) if isinstance(value, str) else value, ",", -1)


def trip_columns(fields) -> list:
    """The 17 typed trip columns read from a split-field array column."""
    cols = []
    for i, name in enumerate(TRIP_FIELDS):
        piece = F.get(fields, i)
        cols.append((piece if name in TEXT_FIELDS else parse_number(piece)).alias(name))
    return cols


def typed_trips(lines: DataFrame) -> DataFrame:
    """Split well-formed lines into the 17 named trip columns.

    Text fields stay verbatim and untrimmed. A numeric field becomes a DOUBLE
    when it is a finite number under the number rule, else NULL. The field
    array is built once per line; each column reads one element of it. The
    split array's size is the field count, so no separate count is needed.
    """
    # explode(array(...)) of the one split array puts the split in a Generate
    # node. Filters on typed columns cannot be pushed below it, so the split
    # runs once per line instead of once per predicate, while unused typed
    # columns are still pruned from the projection above it.
    split = lines.select("file_name", "line_no", F.explode(F.array(split_fields())).alias("_fields"))
    well_formed = split.where(F.size("_fields") == N_TRIP_FIELDS)
    return well_formed.select("file_name", "line_no", *trip_columns(F.col("_fields")))


def paid_rule() -> F.Column:
    """Duration > 60 s, distance > 0, fare > 0 and total > 0 (NULL is not true)."""
    return (
        (F.col("trip_time_in_secs") > 60)
        & (F.col("trip_distance") > 0)
        & (F.col("fare_amount") > 0)
        & (F.col("total_amount") > 0)
    )


def moving_rule() -> F.Column:
    """Distance > 0 and surcharge >= 0."""
    return (F.col("trip_distance") > 0) & (F.col("surcharge") >= 0)


def parsed_rule() -> F.Column:
    """Distance, surcharge, tip and total are all numbers."""
    return (
        F.col("trip_distance").isNotNull()
        & F.col("surcharge").isNotNull()
        & F.col("tip_amount").isNotNull()
        & F.col("total_amount").isNotNull()
    )


def paid_trips(trips: DataFrame) -> DataFrame:
    """Rule for the taxi and per-minute rankings; exactly 60 seconds is dropped."""
    return trips.where(paid_rule())


def moving_trips(trips: DataFrame) -> DataFrame:
    """Rule for the best-hour job; duration, fare, tip, total and pickup are not checked."""
    return trips.where(moving_rule())


def parsed_trips(trips: DataFrame) -> DataFrame:
    """Rule for payment, per-mile and tip jobs: the four amounts are numbers."""
    return trips.where(parsed_rule())


# Cleaning rules by name, as row predicates over typed trips.
RULES = {"paid": paid_rule, "moving": moving_rule, "parsed": parsed_rule}
