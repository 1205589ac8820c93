"""Exact quantiles by counted values agree with Spark's own percentile functions."""

import random

import pytest
from pyspark.sql import functions as F

from farelens.operators import stats
from farelens.plans import trip_queries

PROBS = (0.0, 0.25, 0.5, 0.75, 0.9, 1.0)


@pytest.fixture(scope="module")
def values(spark):
    """Made-up groups of values: spread over many sizes and both signs, mostly equal,
    packed closely together, single, and in a group without a name."""
    rng = random.Random(7)
    rows = [("spread", rng.choice((-1, 1)) * 10 ** rng.uniform(-300, 300)) for _ in range(1001)]
    rows += [("equal", rng.choice((0.0, -0.0, 2.5, 2.5, 2.5, 7.0))) for _ in range(500)]
    rows += [("close", 1000 + rng.random()) for _ in range(500)]
    rows += [("one", 3.0), ("two", 1.0), ("two", 2.0), ("two", None), (None, 5.0), (None, 6.0)]
    rows += [("odd", x) for x in (float("inf"), float("-inf"), 0.0, 5e-324, -5e-324)]
    rows += [("not", x) for x in (float("nan"), float("nan"), 1.0, -1.0, 2.0)]
    return spark.createDataFrame(rows, "name string, x double")


def test_interpolated_quantiles(values):
    found = stats.quantiles_of_counts(stats.value_counts(values, "x", ["name"]), PROBS, ["name"])
    rows = values.where("coalesce(name, '') NOT IN ('odd', 'not')").groupBy("name")
    right = rows.agg(F.count("x").alias("n"), F.avg("x").alias("mean"), F.percentile("x", list(PROBS)).alias("q")).collect()
    got = {r.name: r for r in found.collect()}
    assert len(got) == len(right) + 2
    for r in right:
        assert got[r.name].n == r.n
        assert got[r.name].mean == pytest.approx(r.mean)
        assert got[r.name].q == pytest.approx(r.q, rel=1e-12)


def test_discrete_quantiles(values):
    found = stats.quantiles_of_counts(stats.value_counts(values, "x", ["name"]), PROBS, ["name"], discrete=True)
    exprs = [F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY x)").alias(f"q{i}") for i, p in enumerate(PROBS)]
    right = {r[0]: list(r[1:]) for r in values.groupBy("name").agg(*exprs).collect()}
    as_text = lambda q: [str(x + 0.0) for x in q]
    assert {r.name: as_text(r.q) for r in found.collect()} == {name: as_text(q) for name, q in right.items()}


def test_no_values(values):
    none = stats.mean_and_quartiles(values.where("x IS NULL"), "x").collect()
    assert [tuple(r) for r in none] == [(0, None, None, None, None)]
    assert stats.top_exact_outliers(values.where("x IS NULL"), "x", 3).collect() == []


def test_top_outliers_keep_repeats(spark):
    rows = spark.createDataFrame([(float(x),) for x in [*range(20), 100, 100, 100, 90, -500]], "x double")
    assert [r.x for r in stats.top_exact_outliers(rows, "x", 2).collect()] == [100.0, 100.0]
    assert [r.x for r in stats.top_exact_outliers(rows, "x", 10).collect()] == [100.0, 100.0, 100.0, 90.0, -500.0]


def final_plan(df, capsys) -> str:
    """The plan that ran, without the initial ones that adaptive execution also prints."""
    df.collect()
    capsys.readouterr()
    df.explain()
    kept, margin = [], 0
    for line in capsys.readouterr().out.splitlines():
        at = len(line) - len(line.lstrip(" :+-"))
        if at < margin:
            margin = 0
        if "== Initial Plan ==" in line and not margin:
            margin = at
        if not margin:
            kept.append(line)
    return "\n".join(kept)


@pytest.mark.parametrize("name", ["tip_summary", "top_total_outliers_exact", "column_statistics", "iqr_fences"])
def test_input_is_read_once(spark, sf0001, capsys, name):
    plan = final_plan(getattr(trip_queries, name)(spark, sf0001), capsys)
    assert plan.count("FileScan") == 1
    assert "ReusedExchange" in plan and "percentile" not in plan
