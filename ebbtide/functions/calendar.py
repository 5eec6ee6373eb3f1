"""Run clocks, calendar ages and cutoff predicates.

A retention run is evaluated at one explicit instant, ``as_of``, instead of
the wall clock, so a run is repeatable and can be previewed. Every cutoff is
built from literals, so Catalyst folds it to a constant and the comparison
reaches the Parquet scan as a pushed filter.

Two anchors exist. A *date* anchor starts from the run date at midnight
(``today``); a *timestamp* anchor starts from ``as_of`` and keeps its time of
day. Calendar months and years clamp to the end of a shorter month, so
2024-02-29 minus one year is 2023-02-28.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

AsOf = "str | _dt.datetime | _dt.date"


def as_of_text(as_of) -> str:
    """Canonical ``YYYY-MM-DD HH:MM:SS[.ffffff]`` text of a run instant."""
    if isinstance(as_of, _dt.datetime):
        return as_of.isoformat(sep=" ")
    if isinstance(as_of, _dt.date):
        return f"{as_of.isoformat()} 00:00:00"
    text = str(as_of).strip().replace("T", " ")
    parsed = _dt.datetime.fromisoformat(text)
    return parsed.isoformat(sep=" ")


def run_timestamp(as_of) -> Column:
    """The run instant as a ``timestamp_ntz`` literal."""
    return F.lit(as_of_text(as_of)).cast("timestamp_ntz")


def run_date(as_of) -> Column:
    """The run date (``today``) as a ``date`` literal."""
    return F.to_date(run_timestamp(as_of))


def date_minus_days(c: Column, days: int) -> Column:
    """Date of ``c`` minus ``days`` calendar days."""
    return F.date_sub(F.to_date(c), days)


def date_minus_months(c: Column, months: int) -> Column:
    """Date of ``c`` minus calendar months, clamping to the month end."""
    return F.add_months(F.to_date(c), -months)


def date_minus_years(c: Column, years: int) -> Column:
    """Date of ``c`` minus calendar years; February 29 becomes February 28."""
    return F.add_months(F.to_date(c), -12 * years)


def timestamp_minus_interval(c: Column, years: int = 0, months: int = 0, days: int = 0) -> Column:
    """``c`` minus a calendar interval, keeping the time of day.

    Unlike ``add_months`` this keeps hours down to microseconds; a day past
    the target month's end becomes that month's last day.
    """
    out = c.cast("timestamp_ntz")
    if years or months:
        out = out - F.make_ym_interval(F.lit(years), F.lit(months))
    if days:
        out = out - F.make_dt_interval(F.lit(days))
    return out


@dataclass(frozen=True)
class Age:
    """A calendar age such as one year, three months or 31 days."""

    years: int = 0
    months: int = 0
    days: int = 0

    @property
    def total_months(self) -> int:
        return 12 * self.years + self.months


def cutoff(as_of, age: Age, anchor: str = "date") -> Column:
    """The ``timestamp_ntz`` instant that is ``age`` before the run.

    ``anchor="date"`` counts back from midnight of the run date;
    ``anchor="timestamp"`` counts back from ``as_of`` itself.
    """
    if anchor == "date":
        d = run_date(as_of)
        if age.total_months:
            d = F.add_months(d, -age.total_months)
        if age.days:
            d = F.date_sub(d, age.days)
        return d.cast("timestamp_ntz")
    if anchor == "timestamp":
        return timestamp_minus_interval(run_timestamp(as_of), age.years, age.months, age.days)
    raise ValueError(f"anchor must be 'date' or 'timestamp', not {anchor!r}")


def older_than(c: Column, limit: Column, inclusive: bool = False) -> Column:
    """``c < limit`` (strict) or ``c <= limit`` (inclusive); NULL stays NULL."""
    c = c.cast("timestamp_ntz")
    return c <= limit if inclusive else c < limit
