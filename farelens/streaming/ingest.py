"""Continuous ingest of landing trip lines: typed trips and a quarantine.

One streaming query reads each landed file once. After each micro-batch it
writes the typed trips of well-formed lines and the malformed lines (with
their field count) as that batch's rows of two batch-stamped tables
(results.py). The batch is persisted while both are written, so its files are
read once. A replayed batch (after a failure or a restart) writes the same rows
under a new run token and readers take one copy, so every line lands exactly
once, in exactly one of the two tables, and repeated input lines stay repeated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelens.operators.cleaning import malformed_lines, typed_trips
from farelens.plans.sql_common import TRIP_VIEWS_SQL
from farelens.schema import TRIP_SCHEMA
from farelens.streaming.feed_jobs import AVAILABLE_NOW
from farelens.streaming.results import new_run_token, read_batches, write_batch
from farelens.streaming.sources import read_line_stream
from farelens.streaming.workspace import new_run_dir


def run_trip_lines_ingest(spark: SparkSession, lines_path: str, trips_dir: str, quarantine_dir: str,
                          checkpoint_dir: str, max_files_per_trigger: int = None,
                          trigger: dict = None) -> StreamingQuery:
    """Start the ingest stream into the trips and quarantine tables."""
    lines = read_line_stream(spark, lines_path, max_files_per_trigger)
    run_token = new_run_token()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(typed_trips(batch), trips_dir, batch_id, run_token)
            write_batch(malformed_lines(batch), quarantine_dir, batch_id, run_token)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def read_ingested(spark: SparkSession, table_dir: str, schema=TRIP_SCHEMA) -> DataFrame:
    """The rows ingested so far into a trips or quarantine table."""
    return read_batches(spark, table_dir, schema)


def stream_trip_lines_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all trip lines now landed; returns the typed trips table."""
    run = new_run_dir(spark, "stream_trip_lines_ingest")
    run_trip_lines_ingest(
        spark, f"{tables_dir.rstrip('/')}/trip_lines.parquet", f"{run}/trips", f"{run}/quarantine", f"{run}/checkpoint"
    ).awaitTermination()
    return read_ingested(spark, f"{run}/trips")


STREAM_TRIP_LINES_INGEST_SQL = TRIP_VIEWS_SQL + "SELECT * FROM trips"
