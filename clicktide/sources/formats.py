"""Delimited text formats for the feeds, with parsing that tags invalid lines with a reject reason.

The formats have no header or quoting. Lines are split at every separator, whitespace is not
trimmed, and extra trailing fields are ignored.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    split,
    when,
)

from clicktide.functions import parsing

OK = "ok"
TOO_FEW_FIELDS = "too_few_fields"
BAD_ID = "bad_id"
BAD_TIME = "bad_time"
REJECT_REASONS = (TOO_FEW_FIELDS, BAD_ID, BAD_TIME)


@dataclass(frozen=True)
class Field:
    """A field's converter, validation ``pattern``, and reject ``reason`` if validation fails."""

    convert: Callable[[Column], Column]
    pattern: str | None = None
    reason: str | None = None


LONG_ID = Field(parsing.to_long, parsing.integer_pattern(64), BAD_ID)
INT_ID = Field(parsing.to_int, parsing.integer_pattern(32), BAD_ID)
TEXT = Field(parsing.empty_to_null)
WORD = Field(parsing.empty_to_null, "[^ ]+", TOO_FEW_FIELDS)
EPOCH_TIME = Field(parsing.from_epoch_seconds, parsing.EPOCH_SECONDS, BAD_TIME)
LOG_TIME = Field(parsing.from_log_time, parsing.LOG_TIME_PATTERN, BAD_TIME)
SKIPPED = None


class LineFormat:
    """A feed's separator and its fields in input order. ``ts`` is always the last output column.

    Each line is validated with a single regex without being split, so rescanning the text is
    cheaper than caching parsed rows. All methods support both batch and streaming DataFrames.
    """

    def __init__(self, feed: str, separator: str, **fields: Field | None) -> None:
        self.feed = feed
        self.separator = separator
        self.fields = fields
        self.columns = [
            name for name, field in fields.items() if field and name != "ts"
        ] + ["ts"]

    def is_good(self, line_col: str = "line") -> Column:
        """Return a predicate that is true for well-formed lines and false for all others or null."""
        return self._is_free_of(line_col, REJECT_REASONS)

    def accepted(self, lines: DataFrame, line_col: str = "line") -> DataFrame:
        """Return the valid lines, replacing the raw text with typed columns."""
        parts = split(line_col, self.separator, len(self.fields) + 1)
        # The explode blocks predicate pushdown, which would repeat the split for every filter.
        valid_df = lines.filter(self.is_good(line_col)).withColumn(
            line_col, explode(array(parts))
        )
        raw_cols = {
            name: get(line_col, index) for index, name in enumerate(self.fields)
        }
        typed_cols = {
            name: self.fields[name].convert(raw_cols[name]) for name in self.columns
        }
        return valid_df.withColumns(typed_cols).drop(line_col)

    def rejected(self, lines: DataFrame, line_col: str = "line") -> DataFrame:
        """Return the invalid lines, each tagged with the first applicable reject ``reason``."""
        reason = coalesce(
            *(
                when(~self._is_free_of(line_col, [code]), code)
                for code in REJECT_REASONS
            )
        )
        return lines.filter(~self.is_good(line_col)).withColumn("reason", reason)

    def _is_free_of(self, line_col: str, reasons: Sequence[str]) -> Column:
        any_field = f"[^{self.separator}]*"
        field_end = rf"(?={self.separator}|\z)"
        patterns = (
            field.pattern if field and field.reason in reasons else any_field
            for field in self.fields.values()
        )
        # Atomic groups prevent backtracking into earlier fields when a field fails to match.
        line_pattern = self.separator.join(
            f"(?>(?:{pattern}){field_end})" for pattern in patterns
        )
        return isnotnull(line_col) & col(line_col).rlike(rf"\A{line_pattern}")


BEHAVIOR = LineFormat(
    "behavior",
    ",",
    user_id=LONG_ID,
    item_id=LONG_ID,
    category_id=INT_ID,
    behavior=TEXT,
    ts=EPOCH_TIME,
)
AD_CLICK = LineFormat(
    "ad_click",
    ",",
    user_id=LONG_ID,
    ad_id=LONG_ID,
    province=TEXT,
    city=TEXT,
    ts=EPOCH_TIME,
)
LOGIN = LineFormat(
    "login", ",", user_id=LONG_ID, ip=TEXT, event_type=TEXT, ts=EPOCH_TIME
)
ORDER = LineFormat(
    "order", ",", order_id=LONG_ID, event_type=TEXT, tx_id=TEXT, ts=EPOCH_TIME
)
RECEIPT = LineFormat("receipt", ",", tx_id=TEXT, pay_channel=TEXT, ts=EPOCH_TIME)
ACCESS = LineFormat(
    "access",
    " ",
    ip=TEXT,
    user_id=TEXT,
    user_name=SKIPPED,
    ts=LOG_TIME,
    zone=SKIPPED,
    http_method=TEXT,
    url=WORD,
)

FORMATS = {fmt.feed: fmt for fmt in (BEHAVIOR, AD_CLICK, LOGIN, ORDER, RECEIPT, ACCESS)}
