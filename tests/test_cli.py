"""The command-line jobs write the same reports as the job functions."""

import glob
import os

import pytest

from farelens import cli
from tests.golden import GOLDEN_LINES


def saved(folder):
    (part,) = glob.glob(os.path.join(folder, "part-*"))
    with open(part) as f:
        return f.read().splitlines()


def test_cli_jobs(spark, workdir, capsys):
    src = os.path.join(workdir, "trips.csv")
    with open(src, "w") as f:
        f.write("\n".join(GOLDEN_LINES) + "\n")
    cli.run(spark, ["top-taxis", src, os.path.join(workdir, "a")])
    assert saved(os.path.join(workdir, "a")) == ["('M1', 3)", "('M2', 2)", "('M3', 1)"]
    cli.run(spark, ["payment-mix", src, os.path.join(workdir, "b")])
    assert "Cash: 40.00%, Card: 60.00%" in capsys.readouterr().out
    cli.run(spark, ["driver-efficiency", src, os.path.join(workdir, "c"), "--agg", "halving"])
    assert saved(os.path.join(workdir, "c", "driver_efficiency"))[1] == "('D1', 13.75)"
    cli.run(spark, ["outliers", src, os.path.join(workdir, "d"), "--exact"])
    assert saved(os.path.join(workdir, "d", "tip_stats")) == ["Top 10 Outliers: [200.0, -10.0]"]
    with pytest.raises(SystemExit):
        cli.run(spark, ["no-such-job", src, "x"])
