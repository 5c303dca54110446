"""Encounter cost baselines per department. Both measures are computed iteratively on log costs."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    sqrt,
    when,
    zeroifnull,
)

from wardlight.functions.measures import ratio, sum_or_zero
from wardlight.operators.skew import lookup
from wardlight.plans.star import read_encounters
from wardlight.workspace import checkpoint_reliably, scratch_tables

# Limits are inclusive. Widen them slightly so that floating-point error cannot exclude a cost exactly on the limit.
_LIMIT_TOLERANCE_FACTOR = 1 + 1e-10

_EFFECT_TOLERANCE = 1e-5


def trimmed_cost_baseline(encounters: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Summarise each department's positive costs after iteratively removing outliers (sigma clipping).

    A cost is an outlier if its logarithm is more than ``num_stddevs`` standard deviations from the mean of the
    remaining log costs. The remaining costs always form a contiguous range, so each iteration only tightens two
    limits per department, and scans counts per distinct cost rather than individual encounters.
    """
    valid_encounters = encounters.filter(
        isnotnull("department") & (col("cost_per_encounter") > 0)
    )
    with scratch_tables(encounters.sparkSession) as materialize:
        cost_counts = materialize(
            valid_encounters.groupBy(
                "department", col("cost_per_encounter").alias("cost")
            ).count()
        )
        initial_limits = {
            "floor": lit(-np.inf),
            "ceiling": lit(np.inf),
            "centre": lit(0.0),
        }
        state = materialize(
            _trim_outliers_once(cost_counts.withColumns(initial_limits), num_stddevs)
        )
        while not state.filter(~col("settled")).isEmpty():
            costs_with_limits = lookup(
                cost_counts,
                state.select("department", *initial_limits),
                ["department"],
                row_id="cost",
            )
            state = materialize(_trim_outliers_once(costs_with_limits, num_stddevs))
        return checkpoint_reliably(state.drop("settled", *initial_limits))


def _trim_outliers_once(cost_counts: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute statistics for the costs within the current limits, and derive the next limits.

    Squared deviations are summed around the previous mean. If the mean has shifted so far that the variance is lost
    to floating-point cancellation, the limits stay unchanged until the next iteration recentres the sums.
    """
    within_limits = log("cost").between(col("floor"), col("ceiling"))
    weight = when(within_limits, col("count"))
    cost = when(within_limits, col("cost"))
    deviation = log("cost") - col("centre")
    stats = cost_counts.groupBy("department", "floor", "ceiling", "centre").agg(
        F.sum(weight).alias("kept"),
        sum_or_zero(when(~within_limits, col("count"))).alias("trimmed"),
        F.min(cost).alias("low_cost"),
        F.max(cost).alias("high_cost"),
        ratio(F.sum(weight * cost), F.sum(weight)).alias("avg_cost"),
        ratio(F.sum(weight * deviation), F.sum(weight)).alias("shift"),
        ratio(F.sum(weight * deviation * deviation), F.sum(weight)).alias("square"),
    )
    mean = col("centre") + col("shift")
    variance = col("square") - col("shift") ** 2
    has_spread = coalesce(col("low_cost") < col("high_cost"), lit(False))
    margin = when(
        has_spread & (variance > 1e-4 * col("square")),
        num_stddevs * _LIMIT_TOLERANCE_FACTOR * sqrt(variance),
    )
    has_no_outliers = (log("low_cost") >= mean - margin) & (
        log("high_cost") <= mean + margin
    )
    return stats.withColumns(
        {
            "settled": coalesce(has_no_outliers, ~has_spread),
            "floor": greatest("floor", mean - margin),
            "ceiling": least("ceiling", mean + margin),
            "centre": mean,
        }
    ).drop("shift", "square")


def department_cost_index(encounters: DataFrame) -> DataFrame:
    """Estimate each department's cost multiplier, adjusted for patient mix.

    Fits centred log cost with one effect per patient and one per department, with a unit ridge penalty on all
    effects. Given the department effects, a patient's effect is their summed residual divided by
    ``encounters + 1``. Substituting this leaves a linear system in the department effects only, which is solved by
    the conjugate gradient method. Each iteration scans the totals per patient and department. All vectors stay
    distributed, and only their dot products are collected to the driver.
    """
    valid_encounters = encounters.dropna(subset=["patient_id", "department"]).filter(
        col("cost_per_encounter") > 0
    )
    with scratch_tables(encounters.sparkSession) as materialize:
        log_cost = F.sum(log("cost_per_encounter")).alias("log_cost")
        totals = materialize(
            valid_encounters.groupBy("patient_id", "department").agg(
                count("*").alias("n"), log_cost
            )
        )
        mean_log_cost = totals.agg(
            zeroifnull(ratio(F.sum("log_cost"), F.sum("n")))
        ).first()[0]
        initial_state = _department_residuals(
            totals.withColumn("y", col("log_cost") - mean_log_cost * col("n")),
            "residual",
        )
        state = materialize(initial_state).withColumns(
            {"effect": lit(0.0), "direction": lit(0.0)}
        )

        residual = col("residual")
        direction = col("direction")
        matvec = col("direction") + col("left")
        preconditioned, prev_rho = residual / (col("encounters") + 1), 1.0
        while True:
            residual_norm, rho = state.agg(
                sqrt(sum_or_zero(residual * residual)), F.sum(residual * preconditioned)
            ).first()
            # All eigenvalues of the system are at least 1, so the residual norm bounds the error of every effect.
            if residual_norm <= _EFFECT_TOLERANCE:
                return checkpoint_reliably(
                    state.select(
                        "department", "encounters", exp("effect").alias("cost_index")
                    )
                )
            state = state.withColumn(
                "direction", preconditioned + rho / prev_rho * direction
            )
            with_direction = lookup(
                totals,
                state.select("department", "direction"),
                ["department"],
                row_id="patient_id",
            )
            adjusted = _department_residuals(
                with_direction.withColumn("y", col("n") * direction), "left"
            ).drop("encounters")
            state = materialize(state.join(adjusted, "department"))
            step_size = rho / state.agg(F.sum(direction * matvec)).first()[0]
            updates = {
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
            state, prev_rho = state.withColumns(updates).drop("left"), rho


def _department_residuals(totals: DataFrame, output_col: str) -> DataFrame:
    """Return each department's ``encounters`` and, as ``output_col``, its residual ``y`` after fitting patient effects."""
    effects = totals.groupBy("patient_id").agg(
        (F.sum("y") / (F.sum("n") + 1)).alias("patient_effect")
    )
    residual = F.sum(col("y") - col("n") * col("patient_effect"))
    return (
        totals.join(effects, "patient_id")
        .groupBy("department")
        .agg(F.sum("n").alias("encounters"), residual.alias(output_col))
    )


def run_trimmed_cost_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's typical cost and normal range after iteratively trimming outliers."""
    return trimmed_cost_baseline(read_encounters(spark, data_dir))


def run_department_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's cost index, adjusted for patient mix."""
    return department_cost_index(read_encounters(spark, data_dir))
