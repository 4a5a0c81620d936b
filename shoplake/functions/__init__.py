"""Column functions: built-in Spark expressions only, so every plan stays inside
whole-stage code generation with no Python evaluation."""

from shoplake.functions.dates import (
    calendar,
    date_folder,
    date_key,
    epoch_micros_to_timestamp,
    epoch_millis_to_timestamp,
    epoch_seconds_to_timestamp,
    is_weekend,
    quarter_label,
    time_key,
    time_key_to_date,
    weekday_name,
)
from shoplake.functions.text import (
    blank_to_null,
    location_key,
    normalized_label,
    parse_int,
    parse_true,
    split_location,
    strict_date,
    strict_int,
)
from shoplake.functions.records import json_records

__all__ = [
    "blank_to_null",
    "calendar",
    "date_folder",
    "date_key",
    "epoch_micros_to_timestamp",
    "epoch_millis_to_timestamp",
    "epoch_seconds_to_timestamp",
    "is_weekend",
    "json_records",
    "location_key",
    "normalized_label",
    "parse_int",
    "parse_true",
    "quarter_label",
    "split_location",
    "strict_date",
    "strict_int",
    "time_key",
    "time_key_to_date",
    "weekday_name",
]
