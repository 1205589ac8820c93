"""The skew-safe halving fold against a literal left fold."""

import random

from farelens.operators.halving import halving_fold


def literal_fold(rows):
    out = {}
    by_key = {}
    for k, t, r in rows:
        by_key.setdefault(k, []).append((t, r))
    for k, items in by_key.items():
        items.sort()
        acc = items[0][1]
        for _, r in items[1:]:
            acc = (acc + r) / 2
        out[k] = acc
    return out


def test_matches_literal_fold_with_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    # One hot key with a third of the rows, spread over many range partitions.
    for i in range(6000):
        rows.append(("hot", f"2013-01-{rnd.randint(1, 31):02d} {rnd.randint(0, 23):02d}:00:00", rnd.uniform(-5, 50)))
    for i in range(12000):
        k = f"k{rnd.randint(0, 400)}"
        rows.append((k, f"2013-01-{rnd.randint(1, 31):02d} 0{rnd.randint(0, 9)}:00:00", float(rnd.randint(1, 9))))
    rows.append(("single", "x", 3.5))
    rows += [("pair", "same", 2.0), ("pair", "same", 6.0)]
    df = spark.createDataFrame(rows, "k string, t string, r double")
    got = {r.k: r.h for r in halving_fold(df, "k", ["t"], "r", "h", num_partitions=37).collect()}
    want = literal_fold(rows)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-9 * max(1.0, abs(want[k])), k
    assert got["single"] == 3.5 and got["pair"] == 4.0


def test_same_result_for_any_partitioning(spark):
    rows = [("d", f"t{i % 13:02d}", float(i % 7)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, t string, r double")
    results = {n: halving_fold(df, "k", ["t"], "r", "h", num_partitions=n).collect()[0].h for n in (1, 3, 50)}
    assert max(results.values()) - min(results.values()) < 1e-12
    assert abs(results[1] - literal_fold(rows)["d"]) < 1e-12


def test_hot_group_of_identical_rows_is_split(spark):
    rows = [("d", "same", 5.0)] * 3000 + [("d", "later", 9.0)] + [("e", "x", 1.0)]
    df = spark.createDataFrame(rows, "k string, t string, r double")
    got = {r.k: r.h for r in halving_fold(df, "k", ["t"], "r", "h", num_partitions=16).collect()}
    want = literal_fold(rows)
    assert abs(got["d"] - want["d"]) < 1e-12 and got["e"] == 1.0
