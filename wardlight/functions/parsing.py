"""Strict parsing of incoming CSV lines.

Spark's casts are lenient: they trim whitespace, round ``1.005``, and accept ``yes`` as true or ``2023`` as a date.
Malformed amounts and dates from external clinics must be rejected, so the format is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
)

_CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields, unquoting them and preserving whitespace."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``; null if it is empty, malformed or not a valid value of that type."""
    if isinstance(data_type, StringType):
        return when(text != "", text)
    return when(
        text.rlike(rf"\A(?:{_get_type_pattern(data_type)})\z"), text.try_cast(data_type)
    )


def _get_type_pattern(data_type: DataType) -> str:
    match data_type:
        case BooleanType():
            return "(?i:true|false)"
        case DateType():
            return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
        case IntegralType():
            return "[-+]?[0-9]+"
        case DecimalType(precision=precision, scale=scale):
            return rf"-?[0-9]{{1,{precision - scale}}}(?:\.[0-9]{{1,{scale}}})?"
    raise TypeError(f"No spelling is defined for {data_type.simpleString()}.")
