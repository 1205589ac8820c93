"""A typed trip table split by pickup date, loaded once from landed text lines.

Later jobs read the archive instead of parsing the text again, and a filter on
pickup_date reads only its days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions import pickup_date
from farelens.operators.cleaning import typed_trips
from farelens.plans.sql_common import STAMP_DATE_SQL, TRIP_VIEWS_SQL
from farelens.schema import TRIP_SCHEMA
from farelens.sources import trip_lines_table
from farelens.sources.tables import read_if_present
from farelens.streaming.workspace import new_run_dir

ARCHIVE_SCHEMA = T.StructType([*TRIP_SCHEMA.fields, T.StructField("pickup_date", T.DateType())])
_LINE = ["file_name", "line_no"]


def load_trip_archive(lines: DataFrame, archive_dir: str) -> None:
    """Add the trips of landed lines to the archive, which is made if it is missing.

    A line is known by its file and number, so lines that landed twice, or that an earlier
    load has added, add no rows. Loads of one archive must not run at the same time.
    """
    trips = typed_trips(lines).withColumn("pickup_date", pickup_date("pickup_datetime")).dropDuplicates(_LINE)
    present = read_if_present(lines.sparkSession, archive_dir, ARCHIVE_SCHEMA)
    if present is not None:
        trips = trips.join(present.select(*_LINE), _LINE, "left_anti")
    # Rebalancing gathers each date in few files, and splits those with very many trips.
    trips.hint("rebalance", "pickup_date").write.mode("append").partitionBy("pickup_date").parquet(archive_dir)


def read_trip_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_dir)


def trip_archive_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive of all trip lines now landed."""
    archive = new_run_dir(spark, "trip_archive")
    load_trip_archive(trip_lines_table(spark, tables_dir), archive)
    return read_trip_archive(spark, archive)


TRIP_ARCHIVE_BY_DATE_SQL = TRIP_VIEWS_SQL + (
    f"SELECT *, {STAMP_DATE_SQL} AS pickup_date FROM trips QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1"
)
