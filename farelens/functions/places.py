"""Positions as cells of a grid, and wall-clock times as whole numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600_000_000
_START = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def has_position(lon: str, lat: str) -> Column:
    """Whether two columns hold a position: in range, and not 0 in both, which means that
    none was recorded. Null and NaN fail."""
    lon, lat = F.col(lon), F.col(lat)
    return F.coalesce(lon.between(-180, 180) & lat.between(-90, 90) & ~((lon == 0) & (lat == 0)), F.lit(False))


def cell(degrees: str, per_degree: int = 100) -> Column:
    """The number of the cell that a coordinate lies in, in exact decimal arithmetic."""
    return F.floor(F.col(degrees).cast("decimal(12,6)") * per_degree).cast("int")


def to_micros(stamp: str) -> Column:
    """Microseconds from 1970 to a time without a time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {_START}, {stamp})")


def from_micros(micros: str) -> Column:
    return F.expr(f"timestampadd(SECOND, {micros} DIV 1000000, timestampadd(MICROSECOND, CAST({micros} % 1000000 AS INT), {_START}))")
