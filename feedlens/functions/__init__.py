"""Column expressions shared by the jobs: tolerant casts, trimming, gates, dates."""

from feedlens.functions.columns import (
    CLICK_EVENT,
    CONTROL_CHARS,
    DWELL_EVENT,
    DWELL_PAGES,
    EXPOSURE_EVENTS,
    MIN_CLIENT_VERSION,
    day_of,
    digits_only,
    epoch_ms_13,
    int_part,
    is_nonzero_number,
    numeric_version_gate,
    strip_control,
    version_filter,
    version_gate,
)
from feedlens.functions.dates import day_range, lookback_start, shift_hour_text, valid_day

__all__ = [
    "CLICK_EVENT",
    "CONTROL_CHARS",
    "DWELL_EVENT",
    "DWELL_PAGES",
    "EXPOSURE_EVENTS",
    "MIN_CLIENT_VERSION",
    "day_of",
    "day_range",
    "digits_only",
    "epoch_ms_13",
    "int_part",
    "is_nonzero_number",
    "lookback_start",
    "numeric_version_gate",
    "shift_hour_text",
    "strip_control",
    "valid_day",
    "version_filter",
    "version_gate",
]
