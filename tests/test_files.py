"""Reading trip text files and saving reports: round trips, line numbers,
compressed input and refusal to overwrite."""

import bz2
import glob
import os

import pytest

from farelens.plans import jobs
from farelens.sources import read_text_lines
from farelens.sources.text import split_count_bound
from tests.golden import GOLDEN_LINES


def write_text(path, lines, compress=False):
    data = ("\n".join(lines) + "\n").encode()
    if compress:
        data = bz2.compress(data)
    with open(path, "wb") as f:
        f.write(data)
    return path


def read_saved(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    assert len(parts) == 1, parts
    with open(parts[0]) as f:
        return f.read().splitlines()


@pytest.fixture()
def golden_files(workdir):
    plain = write_text(os.path.join(workdir, "trips.csv"), GOLDEN_LINES)
    packed = write_text(os.path.join(workdir, "trips.csv.bz2"), GOLDEN_LINES, compress=True)
    return plain, packed


def test_text_lines_keep_order_and_numbers(spark, golden_files):
    for path in golden_files:
        got = sorted((r.line_no, r.value) for r in read_text_lines(spark, path).collect())
        assert got == [(i + 1, v) for i, v in enumerate(GOLDEN_LINES)]


def test_line_numbers_across_splits(spark, workdir):
    files = {}
    for name, n in (("big.csv", 20000), ("other.csv.bz2", 7000)):
        lines = [f"{name} line {i}," + "x" * (i % 50) for i in range(n)]
        files[name] = (write_text(os.path.join(workdir, name), lines, name.endswith(".bz2")), lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_text_lines(spark, [p for p, _ in files.values()]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == sum(len(lines) for _, lines in files.values())
    for name, (path, lines) in files.items():
        mine = [r for r in got if r.file_name.endswith(name)]
        assert sorted(r.line_no for r in mine) == list(range(1, len(lines) + 1))
        assert all(lines[r.line_no - 1] == r.value for r in mine)


def test_top_taxis_job_round_trip(spark, golden_files, workdir):
    out = os.path.join(workdir, "out_top")
    jobs.top_taxis_job(spark, golden_files[1], out)
    assert read_saved(out) == ["('M1', 3)", "('M2', 2)", "('M3', 1)"]
    with pytest.raises(Exception):
        jobs.top_taxis_job(spark, golden_files[1], out)


def test_report_jobs(spark, golden_files, workdir):
    src = golden_files[0]
    jobs.top_drivers_per_minute_job(spark, src, os.path.join(workdir, "minute"))
    assert read_saved(os.path.join(workdir, "minute")) == [
        "('D1', 5.0)", "('D2', 3.0)", "('D3', 3.0)", "('D5', 1.0)"
    ]
    jobs.best_hour_job(spark, src, os.path.join(workdir, "hour"))
    assert read_saved(os.path.join(workdir, "hour")) == ["(23, 1.0)"]
    hourly, overall = jobs.payment_mix_job(spark, src, os.path.join(workdir, "pay"))
    assert read_saved(os.path.join(workdir, "pay", "payment_by_hour")) == [
        "(7, 50.0)", "(8, 50.0)", "(20, 100.0)", "(23, 33.33)"
    ]
    assert [tuple(r) for r in overall.collect()] == [(40.0, 60.0)]
    jobs.driver_efficiency_job(spark, src, os.path.join(workdir, "mile"), agg_name="halving")
    lines = read_saved(os.path.join(workdir, "mile", "driver_efficiency"))
    assert lines[:2] == ["('D2', 15.0)", "('D1', 13.75)"] and len(lines) == 6
    jobs.tip_summary_job(spark, src, os.path.join(workdir, "tips"))
    assert read_saved(os.path.join(workdir, "tips")) == [
        "Mean Tip: 4.9", "Median Tip: 1.0", "Q1: 0.0", "Q3: 2.0"
    ]
    jobs.outlier_job(spark, src, os.path.join(workdir, "outl"), exact=True)
    assert read_saved(os.path.join(workdir, "outl", "tip_stats")) == ["Top 10 Outliers: [200.0, -10.0]"]


def test_ingest_job_splits_every_line_once(spark, golden_files, workdir):
    out = {k: os.path.join(workdir, k) for k in ("t", "q", "h")}
    trips = jobs.ingest_job(spark, golden_files[1], out["t"], out["q"], out["h"])
    quarantine = spark.read.parquet(out["q"])
    assert trips.count() + quarantine.count() == len(GOLDEN_LINES)
    assert sorted(r.line_no for r in quarantine.collect()) == [11, 12]
    hours = [tuple(r)[1:] for r in spark.read.parquet(out["h"]).collect()]
    assert hours == [(9, "junk")]


def test_unnumbered_lines(spark, golden_files):
    df = read_text_lines(spark, golden_files[0], line_numbers=False)
    assert sorted(r.value for r in df.collect()) == sorted(GOLDEN_LINES)
    assert {r.line_no for r in df.collect()} == {None}


def test_line_numbers_across_bzip2_splits(spark, workdir):
    # Level 1 uses 100 kB blocks, so the compressed file splits between blocks.
    lines = [f"{i:07d}," + "abcdefghij" * (i % 7) for i in range(60000)]
    path = os.path.join(workdir, "many_blocks.csv.bz2")
    with open(path, "wb") as f:
        f.write(bz2.compress(("\n".join(lines) + "\n").encode(), compresslevel=1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        parts = spark.read.text(path).rdd.getNumPartitions()
        # One file: every partition holds one split, so the bound covers them all.
        assert split_count_bound(spark.read.text(path)) >= parts
        got = read_text_lines(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert parts > 1
    assert sorted(r.line_no for r in got) == list(range(1, len(lines) + 1))
    assert all(lines[r.line_no - 1] == r.value for r in got)


def test_carriage_returns_stay_in_the_line(spark, workdir):
    lines = ["a,b\r", "c,d", "e\rf,g"]
    for compress in (False, True):
        path = write_text(os.path.join(workdir, f"cr{int(compress)}.csv" + (".bz2" if compress else "")), lines, compress)
        got = sorted((r.line_no, r.value) for r in read_text_lines(spark, path).collect())
        assert got == [(1, "a,b\r"), (2, "c,d"), (3, "e\rf,g")]


def test_line_numbers_without_broadcast(spark, golden_files):
    scan = spark.read.text(golden_files[0])
    assert split_count_bound(scan) >= 1
    got = sorted((r.line_no, r.value) for r in read_text_lines(spark, golden_files, max_broadcast_splits=0).collect())
    assert got == sorted([(i + 1, v) for i, v in enumerate(GOLDEN_LINES)] * 2)
