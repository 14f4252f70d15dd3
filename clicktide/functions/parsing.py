"""Regex patterns for validating text fields, and conversions that never raise on invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    substring,
    timestamp_seconds,
    try_make_timestamp_ltz,
    when,
)

EPOCH_SECONDS = "[0-9]{1,10}"

# Date validation: day/month pairs that are valid in any year, plus 29 February in leap years.
_DAY_AND_MONTH = (
    "(?:0[1-9]|1[0-9]|2[0-8])/02"
    "|(?:0[1-9]|[12][0-9]|30)/(?:0[13-9]|1[0-2])"
    "|31/(?:0[13578]|1[02])"
)
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
_DATE = f"(?:{_DAY_AND_MONTH})/(?!0000)[0-9]{{4}}|29/02/(?:{_LEAP_YEAR})"

# A valid timestamp in dd/MM/yyyy:HH:mm:ss format.
LOG_TIME_PATTERN = f"(?:{_DATE}):(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def integer_pattern(bits: int) -> str:
    """Build a regex for ASCII integers that fit in a signed type of the given bit width.

    The sign is optional and leading zeros are allowed.
    """
    limit = 2 ** (bits - 1)
    max_value = str(limit - 1)
    shorter_pattern = f"[0-9]{{1,{len(max_value) - 1}}}"
    same_length_patterns = [
        f"{max_value[:i]}[0-{int(digit) - 1}][0-9]{{{len(max_value) - i - 1}}}"
        for i, digit in enumerate(max_value)
        if digit != "0"
    ]
    return f"[+-]?0*(?:{'|'.join([shorter_pattern, *same_length_patterns, max_value])})|-0*{limit}"


def to_long(text: Column) -> Column:
    return text.try_cast("long")


def to_int(text: Column) -> Column:
    return text.try_cast("int")


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def from_epoch_seconds(text: Column) -> Column:
    return when(octet_length(text) <= 10, timestamp_seconds(to_long(text)))


def from_log_time(text: Column) -> Column:
    """Parse an access log timestamp such as ``04/03/2025:09:05:00`` as UTC."""
    day, month, year, hour, minute, second = (
        to_int(substring(text, start, length))
        for start, length in ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2))
    )
    return try_make_timestamp_ltz(year, month, day, hour, minute, second, lit("UTC"))
