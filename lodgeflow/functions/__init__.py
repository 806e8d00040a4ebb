"""Column-level building blocks: dates, money, strict parsing and pseudonyms."""

from lodgeflow.functions.dates import (
    calendar_parts,
    days_in_month,
    ordered_stay,
    parse_day_first,
    parse_day_first_dates,
    parse_view_time,
    stamp_order_key,
    stay_nights,
    view_day,
    week_start,
)
from lodgeflow.functions.money import clean_currency, convert_amount, safe_percentage, with_rate
from lodgeflow.functions.privacy import keyed_user_hash

__all__ = [
    "calendar_parts",
    "clean_currency",
    "convert_amount",
    "days_in_month",
    "keyed_user_hash",
    "ordered_stay",
    "parse_day_first",
    "parse_day_first_dates",
    "parse_view_time",
    "safe_percentage",
    "stamp_order_key",
    "stay_nights",
    "view_day",
    "week_start",
    "with_rate",
]
