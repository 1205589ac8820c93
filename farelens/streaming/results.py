"""Batch-stamped output tables for streaming jobs, written without deletes.

foreachBatch jobs write each micro-batch's rows to
`<table>/batch=<id>/run=<token>` (the token is fresh for every start of the
query) and then record a one-row commit marker under `<table>/_commits/`.
Nothing is ever overwritten or removed. A batch replayed after a failure or a
restart writes the same rows under a new run token, and readers take exactly
one committed run per batch, so no row is lost or read twice. Uncommitted
(partial) writes are never read.

Append-style tables read every committed batch; snapshot tables (the complete
result of a running aggregate after each batch) read the latest one.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.sources.tables import read_if_present


def new_run_token() -> str:
    return uuid.uuid4().hex


def write_batch(df: DataFrame, table_dir: str, batch_id: int, run_token: str) -> None:
    """Write one micro-batch's rows, then its commit marker."""
    df.write.mode("errorifexists").parquet(f"{table_dir}/batch={batch_id}/run={run_token}")
    marker = df.sparkSession.range(1).select(F.lit(True).alias("committed"))
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{table_dir}/_commits/batch={batch_id}/run={run_token}")


def _stamped(spark: SparkSession, pattern: str, schema) -> DataFrame:
    """Rows under batch=*/run=* folders, with batch and run read from the file path;
    None before the first folder is written."""
    df = read_if_present(spark, pattern, schema)
    if df is None:
        return None
    path = F.col("_metadata.file_path")
    return df.withColumn("_batch", F.regexp_extract(path, r"/batch=([0-9]+)/", 1).cast("long")).withColumn(
        "_run", F.regexp_extract(path, r"/run=([^/]+)/", 1)
    )


def _chosen_runs(spark: SparkSession, table_dir: str):
    commits = _stamped(spark, f"{table_dir}/_commits/batch=*/run=*", "committed boolean")
    if commits is None:
        return None
    return commits.groupBy("_batch").agg(F.min("_run").alias("_run"))


def read_batches(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """Committed rows of all batches of a batch-stamped table.

    The chosen-run table has one row per micro-batch, not per data row.
    """
    empty = spark.createDataFrame([], schema)
    chosen = _chosen_runs(spark, table_dir)
    data = _stamped(spark, f"{table_dir}/batch=*/run=*", schema)
    if chosen is None or data is None:
        return empty
    columns = [f.name for f in empty.schema.fields]
    return data.join(chosen, ["_batch", "_run"], "left_semi").select(*columns)


def read_result(spark: SparkSession, table_dir: str, empty: DataFrame) -> DataFrame:
    """The latest committed snapshot of a running aggregate, or `empty` before any batch
    has committed. Only that snapshot's folder is read."""
    chosen = _chosen_runs(spark, table_dir)
    last = chosen and chosen.orderBy(F.desc("_batch")).first()
    if not last:
        return empty
    return spark.read.schema(empty.schema).parquet(f"{table_dir}/batch={last['_batch']}/run={last['_run']}")
