"""Column expressions: run clocks, calendar ages, cutoffs and messages."""

from ebbtide.functions.calendar import (
    Age,
    as_of_text,
    cutoff,
    date_minus_days,
    date_minus_months,
    date_minus_years,
    older_than,
    run_date,
    run_timestamp,
    timestamp_minus_interval,
)
from ebbtide.functions.messages import format_affected_rows

__all__ = [
    "Age",
    "as_of_text",
    "cutoff",
    "date_minus_days",
    "date_minus_months",
    "date_minus_years",
    "format_affected_rows",
    "older_than",
    "run_date",
    "run_timestamp",
    "timestamp_minus_interval",
]
