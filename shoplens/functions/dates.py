"""Reporting months and export names.

Data lag one month, so a run on any day of a month reports the month before it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reporting_period(run_date: Column, period_override: Column | None = None) -> Column:
    """First day of the month before ``run_date``; ``period_override`` wins when set."""
    previous = F.trunc(F.add_months(run_date, -1), "month")
    if period_override is None:
        return previous
    return F.coalesce(period_override, previous)


def export_name(period: Column) -> Column:
    """'yyyy-MM-descriptions.csv' for a reporting month; NULL for a NULL month."""
    return F.concat(F.date_format(period, "yyyy-MM"), F.lit("-descriptions.csv"))


def month_label(period: Column) -> Column:
    """Full month name, comma, year, as the prompts quote it: 'September, 2023'."""
    return F.date_format(period, "MMMM, yyyy")


def is_month_start(day: Column) -> Column:
    return F.dayofmonth(day) == 1


def month_start_utc(day: Column, months_after: int = 0) -> Column:
    """The instant 00:00 UTC on the first day of the month ``months_after`` months after
    ``day``'s month, whatever the session time zone."""
    first = F.add_months(F.trunc(day, "month"), months_after)
    return F.make_timestamp(
        F.year(first), F.month(first), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def format_in_zone(ts: Column, zone: str, pattern: str, session_zone: str) -> Column:
    """Wall-clock time of instant ``ts`` in ``zone``, formatted with ``pattern``.

    ``date_format`` renders in the session time zone, so the instant is shifted to the
    one whose session-zone wall clock equals ``zone``'s wall clock for ``ts``.
    """
    wall = F.to_utc_timestamp(F.from_utc_timestamp(ts, zone), session_zone)
    return F.date_format(wall, pattern)
