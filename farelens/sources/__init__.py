"""Readers for trip text files and for the trip tables."""

from farelens.sources.tables import payment_types_table, read_table, trip_feed_table, trip_lines_table
from farelens.sources.text import read_text_lines

__all__ = [
    "payment_types_table",
    "read_table",
    "read_text_lines",
    "trip_feed_table",
    "trip_lines_table",
]
