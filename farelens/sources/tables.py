"""The trip tables, stored as Parquet under one folder.

  trip_lines     raw text lines of landed trip files: file_name, line_no, value
  trip_feed      typed trip records of the live feed, in arrival order
  feed_export    raw text lines of the feed's trips, as its operator exports them
  payment_types  payment codes and their labels

Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
The tables are read with their declared schemas, so no file footer
is read to infer one and a file with other column types fails clearly.
"""

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from farelens.schema import FEED_SCHEMA, LINE_SCHEMA, PAYMENT_TYPES_SCHEMA


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    """Read table `name` from `tables_dir` (a folder holding name.parquet)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_if_present(spark: SparkSession, path, schema):
    """Parquet files at `path`, or None if there is no such path. Any other problem, such
    as a missing permission, is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def trip_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_lines", LINE_SCHEMA)


def trip_feed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_feed", FEED_SCHEMA)


def feed_export_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_export", LINE_SCHEMA)


def payment_types_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_types", PAYMENT_TYPES_SCHEMA)
