"""Removing redelivered trips from the live feed, exactly once across restarts.

Two feed rows are the same trip when all 17 trip columns are equal (NULL
equals NULL and NaN equals NaN, as in Spark's grouping keys). The first
delivery, the one with the smallest feed_offset, is kept.

Spark's built-in streaming de-duplication keeps whichever copy of a key
reaches it first, and inside one micro-batch that is not the feed order once
rows have been shuffled. So the job is an update-mode aggregation keyed by
the trip columns, entirely on the JVM:

  * min_by(row, feed_offset) keeps the earliest delivery seen so far;
  * the first and the latest micro-batch timestamps in which the trip
    appeared tell whether this batch is the trip's first.

Batches arrive in feed order, so the first batch holding a trip holds its
first delivery, and its min_by is final from then on. After each batch the
trips whose first batch it was are written as that batch's rows of a
batch-stamped table (results.py): a replayed batch writes the same rows again
under a new run token and readers take one copy, so output rows are never lost
or repeated across restarts. The state holds one
row per distinct trip, spread over the state store partitions by the trip key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.schema import FEED_SCHEMA, TRIP_FIELDS
from farelens.streaming.feed_jobs import AVAILABLE_NOW
from farelens.streaming.results import new_run_token, read_batches, write_batch
from farelens.streaming.sources import read_feed_stream
from farelens.streaming.workspace import new_run_dir

_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def first_delivery_state(feed: DataFrame) -> DataFrame:
    """Per trip: its earliest delivery and the first and latest batch times."""
    stamped = feed.withColumn("_batch_at", F.current_timestamp())
    batch_time = F.col("_batch_at")
    return stamped.groupBy(*[F.col(c).alias(f"_k_{c}") for c in TRIP_FIELDS]).agg(
        F.min_by(F.struct(*_COLUMNS), F.col("feed_offset")).alias("row"),
        F.min(batch_time).alias("first_batch_at"),
        F.max(batch_time).alias("last_batch_at"),
    )


def new_first_deliveries(updated: DataFrame) -> DataFrame:
    """From one batch's updated trips, the rows of trips first seen in it."""
    return updated.where(F.col("first_batch_at") == F.col("last_batch_at")).select("row.*")


def run_feed_dedup(spark: SparkSession, feed_path: str, output_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int = None, trigger: dict = None) -> StreamingQuery:
    """Start the de-duplication job, adding first deliveries under `output_dir`."""
    state = first_delivery_state(read_feed_stream(spark, feed_path, max_files_per_trigger))
    run_token = new_run_token()

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(new_first_deliveries(batch), output_dir, batch_id, run_token)

    writer = state.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def read_first_deliveries(spark: SparkSession, output_dir: str) -> DataFrame:
    """The de-duplicated feed written so far."""
    return read_batches(spark, output_dir, FEED_SCHEMA)


def stream_feed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All first deliveries of the feed, after running the job to the end."""
    run = new_run_dir(spark, "stream_feed_dedup")
    run_feed_dedup(spark, f"{tables_dir.rstrip('/')}/trip_feed.parquet", f"{run}/output",
                   f"{run}/checkpoint").awaitTermination()
    return read_first_deliveries(spark, f"{run}/output")


STREAM_FEED_DEDUP_SQL = (
    "SELECT * FROM trip_feed QUALIFY row_number() OVER (PARTITION BY "
    + ", ".join(TRIP_FIELDS)
    + " ORDER BY feed_offset) = 1"
)
