"""Raw trip text files (plain or compressed, e.g. .csv.bz2) as line rows.

read_text_lines gives the same layout as the trip_lines table: file_name,
line_no (1-based within its file) and value. Lines are never split on quotes:
the text reader hands over each line verbatim, and the cleaning rules split it
at every comma.

Line numbers are assigned without moving lines between tasks. Every scan task
reads whole splits of files (bzip2 files split too), and a split's lines arrive
in file order. One small aggregate counts the lines of each split; a window over
those per-split counts (one row per split, not per line) turns them into each
split's first line number; a broadcast join on the split brings that offset
back to the lines. The per-split table grows with the number of splits, about
one row per 128 MB of input.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def split_count_bound(scan: DataFrame) -> int:
    """An upper bound on the splits a file scan reads, without running a job.

    Only a file's last split can share a partition with others, so there are at most as
    many splits as partitions and files together.
    """
    return scan.rdd.getNumPartitions() + len(scan.inputFiles())


def read_text_lines(spark: SparkSession, path, line_numbers: bool = True,
                    max_broadcast_splits: int = 2_000_000) -> DataFrame:
    """Read text files at `path` (a file, folder, glob or list of them).

    Lines end at '\n' only, so a carriage return before it stays part of the
    line (and of its last field), as in the landed files. With
    line_numbers=False, line_no is NULL and the files are scanned once;
    numbering needs the per-split counts first, so it reads them twice.
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read.option("lineSep", "\n")
    if not line_numbers:
        return reader.text(paths).select(
            F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("long").alias("line_no"), "value"
        )
    scan = reader.text(paths)
    raw = scan.select(
        F.col("value"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    # Row ids are consecutive within a task and a task reads a split's lines
    # in order, so (row_id - first row_id of the split) is the line's index in
    # its split. A re-run of a lost task reads the same split again and gets the
    # same ids.
    splits = raw.groupBy("file_name", "block_start").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("row_id").alias("first_row_id")
    )
    by_file = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn(
        "lines_before", F.coalesce(F.sum("n_lines").over(by_file), F.lit(0))
    ).select("file_name", "block_start", "first_row_id", "lines_before")
    # The split table has one row per input split. Below `max_broadcast_splits`
    # (checked on a bound computed before any job runs) it is broadcast, which
    # keeps the lines in their scan tasks; beyond that the join shuffles the
    # lines by split, where no key holds more than one split's lines.
    if split_count_bound(scan) <= max_broadcast_splits:
        splits = F.broadcast(splits)
    return raw.join(splits, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "value",
    )
