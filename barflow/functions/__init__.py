"""Column expressions shared by the operators: numeric coercion, calendar
labels and display formatting."""

from barflow.functions.numeric import (
    finite_double,
    nan_to_null,
    relative_differs,
    whole_number,
)
from barflow.functions.dates import (
    date_epoch_micros,
    month_end,
    parse_date_key,
    utc_date,
    week_end,
)
from barflow.functions.text import fixed4, percent_text, two_decimals_text

__all__ = [
    "date_epoch_micros",
    "finite_double",
    "fixed4",
    "month_end",
    "nan_to_null",
    "parse_date_key",
    "percent_text",
    "relative_differs",
    "two_decimals_text",
    "utc_date",
    "week_end",
    "whole_number",
]
