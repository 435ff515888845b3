"""Column expressions used by the jobs: all built-in Spark functions, no Python per row."""

from ripplekit.functions.text import (
    fields,
    first_token,
    tokens,
    url_subject,
    url_tail,
    url_teacher,
)
from ripplekit.functions.time import epoch_day, format_millis, millis_to_timestamp

__all__ = [
    "fields",
    "first_token",
    "tokens",
    "url_subject",
    "url_tail",
    "url_teacher",
    "epoch_day",
    "format_millis",
    "millis_to_timestamp",
]
