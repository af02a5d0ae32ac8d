"""Business days and show-time parts.

Timestamps are zone-less. The business day of a screening runs from 06:00:00
to 05:59:59 the next morning, so the small hours belong to the previous day.
"""

from pyspark.sql import Column, functions as F

from marquee.constants import BUSINESS_DAY_CUTOFF_HOURS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def business_date(ts: Column | str, cutoff_hours: int = BUSINESS_DAY_CUTOFF_HOURS) -> Column:
    """Calendar date of ``ts`` shifted back by the cutoff."""
    return F.to_date(_col(ts) - F.make_dt_interval(F.lit(0), F.lit(cutoff_hours)))


def calendar_date(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def time_of_day(ts: Column | str) -> Column:
    """Zero-padded 24-hour ``HH:mm:ss``, which sorts as text."""
    return F.date_format(_col(ts), "HH:mm:ss")


def hour_minute(ts: Column | str) -> Column:
    return F.date_format(_col(ts), "HH:mm")


def in_time_band(ts: Column | str, start_hour: int = 7, end_hour: int = 23) -> Column:
    """True when the time of day is in [start_hour:00:00, end_hour:00:00)."""
    hour = F.hour(_col(ts))
    return (hour >= start_hour) & (hour < end_hour)
