"""Streaming readers with declared schemas (a stream never infers one)."""

from pyspark.sql import DataFrame, SparkSession

from farelens.schema import FEED_SCHEMA, LINE_SCHEMA


def _stream_path(path: str) -> str:
    """A glob equal to `path`, so the file stream source accepts a single file
    as well as a folder of files (it refuses a plain file path)."""
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[]{}\\") or not (path[-1].isalnum() or path[-1] in "._-"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int = None) -> DataFrame:
    """The live feed as a stream of typed records (Parquet files at `path`)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(path))


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int = None) -> DataFrame:
    """Landing trip lines (file_name, line_no, value) as a stream of Parquet files."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(path))
