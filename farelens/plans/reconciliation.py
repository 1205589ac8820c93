"""Whether the landed text files and the live feed hold the same trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.cleaning import typed_trips
from farelens.plans.sql_common import TRIP_VIEWS_SQL
from farelens.schema import TEXT_FIELDS, TRIP_FIELDS
from farelens.sources import trip_feed_table
from farelens.sources.tables import feed_export_table

_TIMES = ("pickup_datetime", "dropoff_datetime")
_STAMP = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _comparable(name: str, from_text: bool) -> Column:
    """A trip column such that equal values compare equal: numbers as doubles, times as
    moments; empty texts and NaN are null."""
    value = F.col(name)
    if name in _TIMES:
        value = F.when(value.rlike(_STAMP), value.try_cast("timestamp_ntz")) if from_text else value
    elif name in TEXT_FIELDS:
        value = F.nullif(value, F.lit(""))
    else:
        value = F.nanvl(value.cast("double"), F.lit(None).cast("double"))
    return value.alias(name)


def reconcile(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Trips that the lines and the feed hold in different numbers: the 17 trip columns,
    n_lines and n_feed.

    Copies of a line (same file and number) count once, and so do redeliveries. Both sides
    are counted in one aggregate over their union, so each trip that occurs once on both
    sides is dropped where they meet.
    """
    landed = typed_trips(lines.dropDuplicates(["file_name", "line_no"])).select(
        *[_comparable(c, True) for c in TRIP_FIELDS], F.lit(1).alias("n_lines"), F.lit(0).alias("n_feed"))
    delivered = feed.select(*TRIP_FIELDS).distinct().select(
        *[_comparable(c, False) for c in TRIP_FIELDS], F.lit(0).alias("n_lines"), F.lit(1).alias("n_feed"))
    return landed.union(delivered).groupBy(*TRIP_FIELDS).agg(
        F.sum("n_lines").alias("n_lines"), F.sum("n_feed").alias("n_feed")).where("n_lines != n_feed")


def feed_line_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips in the exported text files but not in the feed, or the reverse."""
    return reconcile(feed_export_table(spark, tables_dir), trip_feed_table(spark, tables_dir))


def _comparable_sql(name: str, from_text: bool) -> str:
    if name in _TIMES:
        stamp = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
        real = f"regexp_matches({name}, '{stamp}') AND left({name}, 4) <> '0000'"
        return f"CASE WHEN {real} THEN TRY_CAST({name} AS TIMESTAMP) END AS {name}" if from_text else name
    if name in TEXT_FIELDS:
        return f"nullif({name}, '') AS {name}"
    return f"CASE WHEN NOT isnan(CAST({name} AS DOUBLE)) THEN CAST({name} AS DOUBLE) + 0.0 END AS {name}"


FEED_LINE_RECONCILIATION_SQL = (
    TRIP_VIEWS_SQL.replace("FROM trip_lines)", "FROM (SELECT DISTINCT ON (file_name, line_no) * FROM feed_export))")
    + f", landed AS (SELECT {', '.join(_comparable_sql(c, True) for c in TRIP_FIELDS)}, 1 AS n_lines, 0 AS n_feed FROM trips), "
    f"firsts AS (SELECT DISTINCT {', '.join(TRIP_FIELDS)} FROM trip_feed), "
    f"delivered AS (SELECT {', '.join(_comparable_sql(c, False) for c in TRIP_FIELDS)}, 0 AS n_lines, 1 AS n_feed FROM firsts) "
    f"SELECT {', '.join(TRIP_FIELDS)}, CAST(sum(n_lines) AS BIGINT) AS n_lines, CAST(sum(n_feed) AS BIGINT) AS n_feed "
    "FROM (FROM landed UNION ALL FROM delivered) GROUP BY ALL HAVING sum(n_lines) <> sum(n_feed)"
)
