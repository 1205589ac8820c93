"""Distribution statistics, fences, outliers and top-k, usable on any table.

Three kinds of quantile appear:
  * interpolated: position (n - 1) * p of the sorted values, interpolating between
    neighbours, as Spark's percentile() does;
  * discrete (fences with exact=True): the smallest value v with at least p * n
    values <= v, as Spark's percentile_disc() does;
  * estimated (approx_quantiles): a value within a rank error, from a mergeable
    sketch, percentile_approx().

The exact kinds never gather the values in one task. Rows are counted per value, and
the counts are added up in buckets of neighbouring values. Only the few buckets that
hold a wanted position are then sorted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The values of a bucket lie within one part in so many of each other.
BUCKETS_PER_E = 100


def column_mean(df: DataFrame, col: str) -> DataFrame:
    """Global mean of a column; one row, NULL when there are no values."""
    return df.agg(F.avg(col).alias(f"mean_{col}"))


# A whole number that grows with the value, NaN last. There are at most 300,000. It is never
# null, so that joins on it add no filter that would keep the counts from being reused.
_SIZE = f"CAST(floor(least(ln(abs(value)), 1000) * {BUCKETS_PER_E}) + {1000 * BUCKETS_PER_E} AS BIGINT)"
_BUCKET = f"coalesce(CASE WHEN value < 0 THEN -{_SIZE} WHEN value > 0 THEN {_SIZE} END, 0)"


def value_counts(df: DataFrame, col: str, group=()) -> DataFrame:
    """How often each value of a column occurs in each group: group, value, n, and the
    value's bucket, by which the counts are partitioned. Nulls are left out."""
    counts = df.where(F.col(col).isNotNull()).groupBy(*group, F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("*", F.expr(_BUCKET).alias("bucket")).repartition(*group, "bucket")


def quantiles_of_counts(counts: DataFrame, probs, group=(), discrete: bool = False) -> DataFrame:
    """Exact quantiles from the result of value_counts: per group n, mean and q, an
    array with a value for each of `probs`. Without groups there is always one row.

    Totals per bucket, the join and the sort within buckets all keep the partitioning of
    the counts. Written as SQL expressions, which take far less time to build.
    """
    keys = [f"`{g}`" for g in group]
    of_group = f"PARTITION BY {', '.join(keys)}" if group else ""
    # Positions count from 0; an interpolated one may lie between two values.
    places = [f"CAST(greatest(ceil(n_values * {p}D) - 1, 0) AS DOUBLE)" if discrete else f"(n_values - 1) * {p}D" for p in map(float, probs)]
    buckets = counts.groupBy(*group, "bucket").agg(F.expr("sum(n) AS size"), F.expr("sum(value * n) AS total")).selectExpr(
        *[f"{k} AS `in_{g}`" for k, g in zip(keys, group)], "bucket AS in_bucket", "size",
        f"sum(size) OVER ({of_group} ORDER BY bucket ROWS UNBOUNDED PRECEDING) - size AS before",
        f"sum(size) OVER ({of_group}) AS n_values", f"sum(total) OVER ({of_group}) AS total",
    ).selectExpr("*", f"array({', '.join(places)}) AS places").where("exists(places, x -> ceil(x) >= before AND floor(x) < before + size)")
    same = " AND ".join(["bucket = in_bucket", *(f"{k} <=> `in_{g}`" for k, g in zip(keys, group))])
    found = counts.join(buckets, F.expr(same)).selectExpr(
        *keys, "value", "n", "n_values", "total", "places",
        f"before + sum(n) OVER (PARTITION BY {', '.join([*keys, 'bucket'])} ORDER BY value ROWS UNBOUNDED PRECEDING) AS end",
    )
    at = lambda place: f"max(CASE WHEN {place} < end AND {place} >= end - n THEN value END)"
    found = found.groupBy(*group).agg(
        F.expr("coalesce(max(n_values), 0) AS n"), F.expr("max(total) / max(n_values) AS mean"), F.expr("max(places) AS places"),
        *[F.expr(f"array({', '.join(at(f'{side}(places[{i}])') for i in range(len(probs)))}) AS {name}") for side, name in (("floor", "low"), ("ceil", "high"))],
    )
    between = "transform(low, (v, i) -> CASE WHEN v = high[i] THEN v ELSE v + places[i] % 1 * (high[i] - v) END)"
    return found.selectExpr(*keys, "n", "mean", f"{between} AS q")


def mean_and_quartiles(df: DataFrame, col: str, group=()) -> DataFrame:
    """Per group n, mean, median, q1 and q3 (interpolated) of a column."""
    found = quantiles_of_counts(value_counts(df, col, group), (0.25, 0.5, 0.75), group)
    return found.select(*group, "n", "mean", *[F.col("q")[i].alias(name) for i, name in ((1, "median"), (0, "q1"), (2, "q3"))])


def exact_quartiles(df: DataFrame, col: str) -> DataFrame:
    """Exact interpolated q1, median and q3 of a column; one row."""
    return mean_and_quartiles(df, col).select("q1", "median", "q3")


def accuracy_for(rel_error: float) -> int:
    """percentile_approx accuracy for a relative rank error.

    Merging the sketches of many partitions adds to their error, up to about
    1 / accuracy, so the accuracy is ten times what the error asks for.
    """
    return max(1, int(round(10.0 / rel_error)))


def approx_quantiles(df: DataFrame, col: str, probs, rel_error: float = 0.01) -> DataFrame:
    """Estimated quantiles of a column within `rel_error` rank error: one row,
    one column per probability, each an actual input value. Columns are named
    by quantile_name (0.25 -> q_0_25)."""
    arr = F.percentile_approx(col, list(probs), accuracy_for(rel_error))
    return df.agg(arr.alias("_q")).select(
        *[F.get(F.col("_q"), i).alias(quantile_name(p)) for i, p in enumerate(probs)]
    )


def approx_quartiles(df: DataFrame, col: str, rel_error: float = 0.01) -> DataFrame:
    """Estimated q1, median and q3 of a column within `rel_error` rank error."""
    q = df.agg(F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy_for(rel_error)).alias("_q"))
    return q.select(*[F.get(F.col("_q"), i).alias(n) for i, n in enumerate(("q1", "median", "q3"))])


def quantile_name(p: float) -> str:
    return "q_" + f"{p:g}".replace(".", "_")


def discrete_quartiles(counts: DataFrame, group=()) -> DataFrame:
    """Per group q1 and q3 of value_counts, as the smallest values with at least 1/4 and
    3/4 of the values at or below them."""
    found = quantiles_of_counts(counts, (0.25, 0.75), group, discrete=True)
    return found.select(*group, F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))


def fence_exprs(factor: float = 1.5) -> list:
    """lower_fence and upper_fence from columns q1 and q3."""
    q1, q3 = F.col("q1"), F.col("q3")
    return [
        (q1 - F.lit(factor) * (q3 - q1)).alias("lower_fence"),
        (q3 + F.lit(factor) * (q3 - q1)).alias("upper_fence"),
    ]


def iqr_fences(df: DataFrame, col: str, factor: float = 1.5, exact: bool = True,
               rel_error: float = 0.01) -> DataFrame:
    """q1, q3 and the fences q1 - f*IQR and q3 + f*IQR of a column; one row.

    exact=True uses discrete quartiles (the smallest value with at least p*n
    values at or below it); exact=False uses the estimated quartiles (within
    `rel_error` rank error), as the saved outlier report does.
    """
    c = F.col(col)
    if exact:
        q = discrete_quartiles(value_counts(df, col))
    else:
        q = df.agg(F.percentile_approx(c, [0.25, 0.75], accuracy_for(rel_error)).alias("_q")).select(
            F.get(F.col("_q"), 0).alias("q1"), F.get(F.col("_q"), 1).alias("q3")
        )
    return q.select("q1", "q3", *fence_exprs(factor))


def iqr_outliers(df: DataFrame, col: str, fences: DataFrame) -> DataFrame:
    """Rows strictly below the lower fence or strictly above the upper one,
    with side 'low' or 'high'.

    `fences` is a single-row aggregate, used as one scalar subquery: it runs
    once (its other references reuse the result) and reaches every task as two
    values, with no join. Values on a fence are not outliers, and with NULL
    fences (no rows) nothing is.
    """
    c = F.col(col)
    f = fences.select(F.struct("lower_fence", "upper_fence")).scalar()
    side = F.when(c < f.getField("lower_fence"), F.lit("low")).when(c > f.getField("upper_fence"), F.lit("high"))
    return df.withColumn("side", side).where(F.col("side").isNotNull())


def top_exact_outliers(df: DataFrame, col: str, k: int) -> DataFrame:
    """The k largest values outside the exact fences of a column, repeats kept. Fences
    and values come from the same counts, so df is read once."""
    counts = value_counts(df, col)
    fences = discrete_quartiles(counts).select(*fence_exprs())
    repeated = counts.select(F.explode(F.array_repeat("value", F.least("n", F.lit(k)).cast("int"))).alias(col))
    return iqr_outliers(repeated, col, fences).select(col).orderBy(F.desc(col)).limit(k)


def top_k(df: DataFrame, by: str, k: int, tie_break=()) -> DataFrame:
    """The k rows with the largest `by`, ties broken by ascending `tie_break`.

    orderBy + limit plans as TakeOrderedAndProject: each task keeps its own k
    best rows and one final task merges them, so nothing is fully sorted.
    """
    order = [F.desc_nulls_last(by)] + [F.asc(c) for c in tie_break]
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group, by: str, k: int, tie_break=()) -> DataFrame:
    """For each group, its k rows with the largest `by`.

    row_number() <= k lets Spark insert a partial per-group limit before the
    shuffle, so each task ships at most k rows per group.
    """
    from pyspark.sql import Window

    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(F.desc_nulls_last(by), *[F.asc(c) for c in tie_break])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")
