"""Column expressions shared by the operators."""

from farelens.functions.parsing import (
    NUMBER_PATTERN,
    PICKUP_HOUR_PATTERN,
    field_count,
    is_cash,
    parse_number,
    pickup_date,
    pickup_date_text,
    pickup_hour,
    round_half_even_2,
)

__all__ = [
    "NUMBER_PATTERN",
    "PICKUP_HOUR_PATTERN",
    "field_count",
    "is_cash",
    "parse_number",
    "pickup_date",
    "pickup_date_text",
    "pickup_hour",
    "round_half_even_2",
]
