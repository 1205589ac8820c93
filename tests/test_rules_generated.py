"""The number and pickup-hour rules against a plain-Python statement of them,
on generated texts (digits, signs, points, exponents, spaces, colons, junk)."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from farelens.functions import parse_number, pickup_hour

_WS = " \t\n\x0b\f\r"
_NUMBER = re.compile(rf"[{_WS}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[{_WS}]*")


def number_rule(text):
    if not _NUMBER.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def hour_rule(stamp):
    parts = stamp.split(" ")
    token = parts[1] if len(parts) > 1 else ""
    token = token.split(":")[0]
    if not re.fullmatch(rf"[{_WS}]*[+-]?[0-9]+[{_WS}]*", token):
        return None
    value = int(token.strip(_WS))
    return value if 0 <= value <= 2**31 - 1 else None


NUMBER_TOKENS = list("0123456789+-.eE xa_\t\rd") + ["1e999", "inf", "nan", "\u0661", "1.5", "0.0"]
STAMP_TOKENS = list("0123456789 :-+T/\tx") + ["2013-01-01", "99999999999", "07:05:00", " 25:00"]


def generated(tokens, n, max_tokens, seed):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(tokens) for _ in range(rnd.randint(0, max_tokens))) for _ in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rules_match_python(spark, seed):
    numbers = generated(NUMBER_TOKENS, 3000, 8, seed)
    stamps = generated(STAMP_TOKENS, 3000, 6, seed + 100)
    df = spark.createDataFrame(list(zip(numbers, stamps)), "n string, s string")
    got = df.select(parse_number(F.col("n")).alias("v"), pickup_hour(F.col("s")).alias("h")).collect()
    for (n, s), r in zip(zip(numbers, stamps), got):
        assert r.v == number_rule(n), repr(n)
        assert r.h == hour_rule(s), repr(s)
