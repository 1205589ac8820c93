"""Helpers shared by the text operators."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.streaming.workspace import checkpointed

# The six ASCII characters between words, as a Java and RE2 character class
# body. Python's bytes.split() and bytes.strip() use the same six.
SPACE = r" \t\n\x0B\f\r"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def utf8(column: pa.Array) -> list:
    """An Arrow text column as UTF-8 bytes; null gives empty bytes."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def in_order(df: DataFrame, *keys: str) -> DataFrame:
    """df range-partitioned and sorted by `keys`, with the number of each row's
    partition as `part`: rows of a lower part come first."""
    return checkpointed(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("part", F.spark_partition_id())
    )


def running_total(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Adds `out`: the sum of `value` over all rows before this one in `order`.

    Each range partition sums its own rows; one row per partition, not per
    document, then gives the partitions' first values.
    """
    rows = in_order(df, order)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy("part").agg(F.sum(value).alias("part_sum")).select(
        "part", F.coalesce(F.sum("part_sum").over(before), F.lit(0)).alias("part_first")
    )
    within = Window.partitionBy("part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn(out, F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(firsts, "part")
        .withColumn(out, F.col(out) + F.col("part_first"))
        .drop("part", "part_first")
    )
