"""The pairwise-halving fold of per-trip rates, per driver, without a hot task.

The fold sorts a driver's rates r_1..r_n and computes acc = r_1, then
acc = (acc + r_k) / 2 for k = 2..n. Unrolled, it is a weighted sum:

    fold = sum_k r_k * 0.5 ** min(n - k + 1, n - 1)
         = sum_k r_k * 0.5 ** (n - k + 1)  +  r_1 * 0.5 ** n

so each rate's weight depends only on how many of the driver's rates come after
it. A window partitioned by driver would put every trip of the busiest driver
into one task. Instead:

  1. Range-partition the narrow (driver, order keys, rate, row id) rows on the
     full sort key and sort within partitions. A driver with many trips spans
     several consecutive partitions, each holding a contiguous run of its rates.
  2. One vectorised pass per partition (mapInPandas, numpy) folds each run of a
     driver into a segment (count c, weighted sum s, first rate), where s uses
     weights counted from the end of the run. Runs never leave their task.
  3. Segments are tiny (drivers + partitions rows). A window over a driver's
     segments counts the rates after each one, and
        fold = sum_segments s * 0.5 ** (rates after the segment) + r_1 * 0.5 ** n.

Weights below 2**-1074 are exactly zero in double precision, as they would be in
the sequential fold.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("part", T.IntegerType(), False),
        T.StructField("c", T.LongType(), False),
        T.StructField("s", T.DoubleType(), False),
        T.StructField("first", T.DoubleType(), False),
        T.StructField("total", T.DoubleType(), False),
    ]
)


def _segments(batches):
    ctx = TaskContext.get()
    part = ctx.partitionId() if ctx is not None else 0
    open_run = None  # the last run so far, which the next batch may continue
    for pdf in batches:
        if pdf.empty:
            continue
        keys = pdf["key"].to_numpy(dtype=object)
        rates = pdf["rate"].to_numpy(dtype=np.float64)
        n = len(keys)
        starts_mask = np.ones(n, dtype=bool)
        starts_mask[1:] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(starts_mask)
        ends = np.append(starts[1:], n)
        run = np.cumsum(starts_mask) - 1
        after = ends[run] - np.arange(n)
        weighted = np.ldexp(rates, -after.astype(np.int64))
        runs = pd.DataFrame(
            {
                "key": keys[starts],
                "part": np.full(len(starts), part, dtype=np.int32),
                "c": (ends - starts).astype(np.int64),
                "s": np.add.reduceat(weighted, starts),
                "first": rates[starts],
                "total": np.add.reduceat(rates, starts),
            }
        )
        if open_run is not None and open_run["key"].iloc[0] == runs["key"].iloc[0]:
            runs.loc[0, "s"] += np.ldexp(open_run["s"].iloc[0], -int(runs["c"].iloc[0]))
            runs.loc[0, "first"] = open_run["first"].iloc[0]
            runs.loc[0, ["c", "total"]] += open_run[["c", "total"]].iloc[0]
            runs["c"] = runs["c"].astype(np.int64)
        elif open_run is not None:
            yield open_run
        yield runs.iloc[:-1]
        open_run = runs.iloc[-1:].reset_index(drop=True)
    if open_run is not None:
        yield open_run


def range_partitions(df: DataFrame, splits_per_partition: int = 4) -> int:
    """Range partitions for the sort: at least spark.sql.shuffle.partitions, and
    one per few input splits so each holds a bounded slice of the narrow rows
    (about 200 MB from four 128 MB splits of lines) whatever the input size.
    Counting the partitions of a plain scan runs no job; an input with a shuffle is
    computed up to it."""
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, df.rdd.getNumPartitions() // splits_per_partition)


def halving_fold(df: DataFrame, key: str, order_by, rate: str, out: str = "halving",
                 num_partitions: int = None, with_mean: bool = False) -> DataFrame:
    """Per `key`, the left fold acc = (acc + r) / 2 of `rate` in `order_by`
    order (ties broken by the rate). Returns key and `out`; with_mean=True also
    returns n_rows and mean_<rate> from the same pass.
    """
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_parts = num_partitions or range_partitions(df)
    # Rows equal in key, order and rate are interchangeable in the fold, so a
    # per-row id is a free last sort key: it lets range partitioning split even
    # a large group of identical repeated rows over several tasks.
    narrow = df.select(
        F.col(key).alias("key"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
        F.col(rate).alias("rate"), F.monotonically_increasing_id().alias("_tie"),
    )
    sort_cols = ["key"] + [f"_o{i}" for i in range(len(order_by))] + ["rate", "_tie"]
    # Without an explicit count (the session default suffices), adaptive execution
    # may merge adjacent small range partitions, which keeps them in order.
    if num_partitions is None and n_parts == configured:
        ranged = narrow.repartitionByRange(*sort_cols)
    else:
        ranged = narrow.repartitionByRange(n_parts, *sort_cols)
    ranged = ranged.sortWithinPartitions(*sort_cols)
    segs = ranged.select("key", "rate").mapInPandas(_segments, _SEGMENT_SCHEMA)
    later_w = Window.partitionBy("key").orderBy(F.desc("part")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    segs = segs.withColumn("after", F.coalesce(F.sum("c").over(later_w), F.lit(0)))
    folded = segs.groupBy("key").agg(
        F.sum(F.col("s") * F.pow(F.lit(0.5), F.col("after"))).alias("_body"),
        F.sum("c").alias("_n"),
        F.min_by("first", "part").alias("_first"),
        F.sum("total").alias("_total"),
    )
    result = [
        F.col("key").alias(key),
        (F.col("_body") + F.col("_first") * F.pow(F.lit(0.5), F.col("_n"))).alias(out),
    ]
    if with_mean:
        result += [F.col("_n").alias("n_rows"), (F.col("_total") / F.col("_n")).alias(f"mean_{rate}")]
    return folded.select(*result)
