"""Column expressions shared by every job (user ids, UTC calendar parts, text rules)."""

from songlake.functions.columns import (
    epoch_second,
    is_play,
    platform,
    region,
    start_time,
    time_parts,
    utc_date,
    utc_hour,
    user_id,
    year_month,
)

__all__ = [
    "epoch_second",
    "is_play",
    "platform",
    "region",
    "start_time",
    "time_parts",
    "utc_date",
    "utc_hour",
    "user_id",
    "year_month",
]
