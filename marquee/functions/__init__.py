"""Column expressions shared by the operators. All run inside whole-stage codegen."""

from marquee.functions.dates import (business_date, calendar_date, hour_minute,
                                     in_time_band, time_of_day)
from marquee.functions.metrics import r2, safe_div, share_percent
from marquee.functions.tags import expected_format, first_bracket, known_tag_count
from marquee.functions.titles import clean_title

__all__ = [
    "business_date", "calendar_date", "hour_minute", "in_time_band", "time_of_day",
    "r2", "safe_div", "share_percent", "expected_format", "first_bracket",
    "known_tag_count", "clean_title",
]
