"""Helpers for unioning DataFrames and conforming them to a schema."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.types import StructField, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine one-row aggregates with different columns into one row, without a join."""
    unioned_df = union_by_name(single_row_dfs)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def fill_calendar_gaps(
    totals: DataFrame, group_col: str, period_col: str, spanning: Column
) -> DataFrame:
    """Add a placeholder row, flagged ``in_calendar``, per group and period so that inactive periods are reported.

    ``period_col`` is a day or month index. The calendar runs from the first to the last period of the rows
    matching ``spanning``. ``totals`` is read three times, so it should be materialized.
    """
    periods = (
        totals.filter(spanning)
        .agg(sequence(F.min(period_col), F.max(period_col)))
        .scalar()
    )
    groups = totals.select(group_col).distinct().withColumn(period_col, periods)
    return union_by_name(
        [
            totals,
            groups.select(
                group_col,
                explode(period_col).alias(period_col),
                lit(True).alias("in_calendar"),
            ),
        ]
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def column_or_default(df: DataFrame, name: str, default: object = None) -> Column:
    """Return the column ``name``, or a ``default`` literal if ``df`` has no such column."""
    return col(name) if name in df.columns else lit(default)


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema`` exactly.

    As in a SQL insert, defaults apply only to missing columns, never to nulls in existing columns.
    """
    defaults = defaults or {}
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column | str:
        if source_types.get(field.name) == field.dataType:
            return field.name
        return (
            column_or_default(df, field.name, defaults.get(field.name))
            .cast(field.dataType)
            .alias(field.name)
        )

    return df.select(*map(conform_column, schema))
