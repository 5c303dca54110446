"""Date and time expressions that do not depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    lit,
    make_date,
    month,
    substring,
    to_date,
    year,
)

from wardlight.schemas import TIMESTAMP

# The largest epoch day that Spark's DATE type can represent, in the year 5,881,580.
MAX_EPOCH_DAY = 2**31 - 1


def epoch_day_to_date(day: Column | str) -> Column:
    """Convert BIGINT days since the Unix epoch to a date; null if outside the DATE range."""
    return date_from_unix_date(
        (col(day) if isinstance(day, str) else day).try_cast("int")
    )


def month_key(day: Column | str) -> Column:
    """Format a date as a ``yyyy-MM`` string, which sorts chronologically."""
    return substring(to_date(day).cast("string"), 1, 7)


def month_number(day: Column | str) -> Column:
    """Return the number of months since January of year 0, so that differences count calendar months."""
    return year(day) * 12 + month(day) - 1


def month_start(month_index: Column | str) -> Column:
    """Convert a :func:`month_number` to the first day of that month."""
    return add_months(make_date(lit(0), lit(1), lit(1)), month_index)


def format_month_number(month_index: Column | str) -> Column:
    """Format a :func:`month_number` as ``yyyy-MM``."""
    return month_key(month_start(month_index))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a TIMESTAMP_NTZ literal, without any time zone conversion."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast(TIMESTAMP)
