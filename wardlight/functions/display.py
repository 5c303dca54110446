"""Locale-independent formatting of report values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    concat_ws,
    date_format,
    format_number,
    lit,
    regexp_replace,
    substring,
    to_date,
    when,
)

from wardlight.schemas import MONEY_TOTAL

# Scorecard status labels.
STATUS_GOOD = "✓ Good"
STATUS_HIGH = "⚠ High"
NOT_APPLICABLE = "—"


def as_count(value: Column) -> Column:
    """Format as an integer with thousands separators, e.g. ``1,500``."""
    return format_number(value, 0)


def as_decimal(value: Column) -> Column:
    """Format with one or two decimal places, e.g. ``3.0`` or ``2.87``."""
    return regexp_replace(value.cast(MONEY_TOTAL).cast("string"), "0$", "")


def as_percent(value: Column) -> Column:
    """Format as a percentage, e.g. ``18.0%`` or ``17.67%``."""
    return concat(as_decimal(value), lit("%"))


def as_dollars(value: Column) -> Column:
    """Format as whole dollars using half-even rounding, e.g. ``$2,981``."""
    return concat(lit("$"), as_count(bround(value.cast(MONEY_TOTAL), 0)))


def benchmark_status(value: Column, target: float) -> Column:
    """Return ``STATUS_GOOD`` at or below the target, and ``STATUS_HIGH`` above it or for a null value."""
    return when(value <= target, STATUS_GOOD).otherwise(STATUS_HIGH)


def report_caption(timestamp: Column) -> Column:
    """Build the report caption, e.g. ``Report generated: April 01, 2025 06:30``."""
    # date_format uses the session time zone, where this hour may fall in a DST gap, so slice the time from a string.
    formatted_date = date_format(to_date(timestamp), "MMMM dd, yyyy")
    return concat_ws(
        " ",
        lit("Report generated:"),
        formatted_date,
        substring(timestamp.cast("string"), 12, 5),
    )
