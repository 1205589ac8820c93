"""Python-style text of values, for the saved reports.

Callers keep NULL inputs NULL with F.when(c.isNotNull(), ...), since Arrow hands
NULL doubles to pandas as NaN.

The saved report lines are Python's text form of each result: the shortest
decimal that reads back as the same double ('200.0', '1e-05', '1e+16'), and
strings quoted and escaped as Python quotes them ("'M1'", "'A\\xa0'"). The JVM
prints doubles differently (1.0E7, and on some runtimes not the shortest
digits), so these two helpers are Arrow-batched pandas UDFs. They are only
applied to report-sized results (a top-k list, one row per hour), never to a
whole table.
"""

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship this module's functions to Python workers by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

@F.pandas_udf(T.StringType())
def float_text(values: pd.Series) -> pd.Series:
    """Shortest round-trip decimal text of each double, as Python prints it."""
    return values.map(lambda v: repr(float(v)))


@F.pandas_udf(T.StringType())
def quoted_text(values: pd.Series) -> pd.Series:
    """Each string quoted and escaped as Python's repr() does."""
    return values.map(lambda v: None if v is None else repr(str(v)))
