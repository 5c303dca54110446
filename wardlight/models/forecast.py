"""Forecast daily admissions per department several weeks ahead.

A forecast is the product of four factors, each estimated at a granularity with enough data to support it:

* the hospital's daily baseline over the last eight weeks;
* seasonality: the change in the hospital's baseline over the same weeks a year earlier;
* the department's share of admissions, weighted towards recent months;
* the department's day-of-week pattern, shrunk towards the hospital's when it has few admissions.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from wardlight.functions.measures import ratio, sum_or_zero
from wardlight.operators.shape import union_by_name
from wardlight.plans.star import read_encounters
from wardlight.workspace import checkpoint_reliably

HORIZON_DAYS = 28

_LEVEL_WINDOW_DAYS = 56
_YEAR_DAYS = 364
_SHARE_HALF_LIFE_DAYS = 120

# Prior weights, in admissions, for shrinking towards no seasonal change and the hospital's day-of-week pattern.
_SEASON_PRIOR = 100
_WEEKDAY_PRIOR = 1000


def count_daily_admissions(encounters: DataFrame) -> DataFrame:
    """Count ``admissions`` per ``department`` and ``day``, omitting days with no admissions."""
    valid_df = encounters.dropna(subset=["department", "admit_date"])
    return valid_df.groupBy("department", col("admit_date").alias("day")).agg(
        count("*").alias("admissions")
    )


def forecast_admissions(
    daily_counts: DataFrame, start_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return a ``forecast`` per department and ``forecast_date``, using only data before ``start_date``."""
    history = daily_counts.withColumn(
        "age", datediff(lit(start_date.isoformat()), "day")
    ).filter(col("age") > 0)
    history_days = history.agg(F.max("age")).first()[0] or 0

    def sum_admissions(min_days_ago: int, max_days_ago: int) -> Column:
        return sum_or_zero(
            when(col("age").between(min_days_ago, max_days_ago), col("admissions"))
        )

    full_week_days = history_days - history_days % 7
    level_days = min(_LEVEL_WINDOW_DAYS, full_week_days) or history_days
    level = ratio(sum_admissions(1, level_days), lit(level_days))
    if history_days >= _YEAR_DAYS + _LEVEL_WINDOW_DAYS and horizon_days <= _YEAR_DAYS:
        prior_year_baseline = (
            sum_admissions(_YEAR_DAYS + 1, _YEAR_DAYS + _LEVEL_WINDOW_DAYS)
            * horizon_days
            / _LEVEL_WINDOW_DAYS
        )
        level *= (
            sum_admissions(_YEAR_DAYS + 1 - horizon_days, _YEAR_DAYS) + _SEASON_PRIOR
        ) / (prior_year_baseline + _SEASON_PRIOR)
    hospital_level = history.agg(zeroifnull(level)).first()[0]

    # ``weekday`` is the offset from ``start_date`` modulo 7. Generate all seven for every department.
    weekday_grid = (
        daily_counts.select("department")
        .distinct()
        .withColumn("weekday", explode(lit(list(range(7)))))
    )
    weekday_totals = (
        union_by_name(
            [weekday_grid, history.withColumn("weekday", pmod(-col("age"), lit(7)))]
        )
        .groupBy("department", "weekday")
        .agg(
            sum_admissions(1, full_week_days).alias("n"),
            sum_or_zero(
                col("admissions") * F.pow(0.5, col("age") / _SHARE_HALF_LIFE_DAYS)
            ).alias("recent"),
        )
    )
    department_window = Window.partitionBy("department")
    weekday_window = Window.partitionBy("weekday")
    hospital_window = Window.partitionBy()
    hospital_weekday_share = (F.sum("n").over(weekday_window) + 1) / (
        F.sum("n").over(hospital_window) + 7
    )
    weekday_factor = (
        7
        * (col("n") + _WEEKDAY_PRIOR * hospital_weekday_share)
        / (F.sum("n").over(department_window) + _WEEKDAY_PRIOR)
    )
    department_share = zeroifnull(
        ratio(
            F.sum("recent").over(department_window),
            F.sum("recent").over(hospital_window),
        )
    )
    return (
        weekday_totals.withColumn(
            "forecast", hospital_level * department_share * weekday_factor
        )
        .filter(col("weekday") < horizon_days)
        .withColumn(
            "ahead", explode(sequence("weekday", lit(horizon_days - 1), lit(7)))
        )
        .select(
            "department",
            date_add(lit(start_date.isoformat()), "ahead").alias("forecast_date"),
            "forecast",
        )
    )


def backtest_admissions(
    encounters: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast the last ``horizon_days`` days from earlier data and join the ``actual`` admissions."""
    daily_counts = checkpoint_reliably(count_daily_admissions(encounters))
    last_day = daily_counts.agg(F.max("day")).first()[0] or date.max
    forecasts = forecast_admissions(
        daily_counts, last_day - timedelta(days=horizon_days - 1), horizon_days
    )
    actuals = daily_counts.withColumnRenamed("day", "forecast_date")
    return forecasts.join(actuals, ["department", "forecast_date"], "left").select(
        "department",
        "forecast_date",
        zeroifnull("admissions").alias("actual"),
        "forecast",
    )


def run_admissions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a four-week forecast of daily admissions per department on the latest four weeks."""
    return backtest_admissions(read_encounters(spark, data_dir))
