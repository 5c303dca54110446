"""The four analytical views, written in Spark SQL so that they can be stored in a catalog for SQL users.

``{name}`` is a placeholder for a star schema table. Rounded metrics use decimal division, with ties rounded away
from zero. A null department or payer forms its own group.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlight.plans.star import (
    read_encounters,
    read_patients,
    read_summary,
    read_materialized_encounters,
)

DENIAL_TREND_SQL = """
SELECT month,
       total_claims,
       denial_count,
       double(CAST(denial_rate_pct AS DECIMAL(6, 4)) * 100) AS denial_rate_pct,
       total_billed,
       total_approved,
       CAST(total_billed - total_approved AS DECIMAL(22, 2)) AS revenue_gap
FROM {kpi_monthly_summary}
ORDER BY month
"""

READMISSION_BY_DEPARTMENT_SQL = """
WITH departments AS (
    SELECT department,
           count(*) AS encounters,
           sum(int(readmitted_30d)) AS readmissions,
           count(readmitted_30d) AS flags,
           CAST(sum(length_of_stay) AS DECIMAL(22, 2)) AS days,
           count(length_of_stay) AS lengths,
           sum(cost_per_encounter) AS cost,
           count(cost_per_encounter) AS costs
    FROM {fact_encounters}
    GROUP BY department
), figures AS (
    SELECT department,
           encounters AS total_encounters,
           readmissions,
           double(round(try_divide(CAST(100 * readmissions AS DECIMAL(22, 2)), flags), 2)) AS readmission_rate_pct,
           double(round(try_divide(days, lengths), 2)) AS avg_los,
           double(round(try_divide(cost, costs), 2)) AS avg_cost
    FROM departments
)
SELECT *, row_number() OVER (ORDER BY readmission_rate_pct DESC NULLS FIRST, department NULLS LAST) AS sort_rank
FROM figures
ORDER BY sort_rank
"""

# Pre-aggregating by patient removes join skew from shared accounts and turns the distinct count into a plain count.
ENGAGEMENT_BY_PAYER_SQL = """
WITH seen AS (
    SELECT patient_id,
           count(*) AS encounters,
           sum(int(readmitted_30d)) AS readmissions,
           sum(length_of_stay) AS days,
           count(length_of_stay) AS lengths,
           sum(cost_per_encounter) AS cost,
           count(cost_per_encounter) AS costs
    FROM {fact_encounters}
    GROUP BY patient_id
), figures AS (
    SELECT payer_type,
           count(*) AS unique_patients,
           sum(encounters) AS total_encounters,
           double(round(try_divide(CAST(sum(days) AS DECIMAL(22, 2)), sum(lengths)), 2)) AS avg_los,
           CAST(sum(cost) AS DECIMAL(22, 2)) AS total_cost,
           double(round(try_divide(CAST(sum(cost) AS DECIMAL(22, 2)), sum(costs)), 2)) AS avg_cost_per_encounter,
           sum(readmissions) AS total_readmissions
    FROM seen JOIN {dim_patients} USING (patient_id)
    GROUP BY payer_type
)
SELECT *, row_number() OVER (ORDER BY total_cost DESC NULLS FIRST, payer_type NULLS LAST) AS sort_rank
FROM figures
ORDER BY sort_rank
"""

# The percentile is interpolated between two adjacent costs, so exceeding it is equivalent to exceeding the lower
# one. A histogram with $100 buckets locates that cost, and only the distinct amounts in its bucket (at most
# 10,000) are sorted. Adaptive query execution handles skew from shared accounts in the final join.
HIGH_COST_ENCOUNTERS_SQL = """
WITH amounts AS (
    SELECT floor(cost_per_encounter / 100) AS band, cost_per_encounter AS amount, count(*) AS n
    FROM {fact_encounters}
    WHERE cost_per_encounter IS NOT NULL
    GROUP BY cost_per_encounter
), bands AS (
    SELECT band,
           sum(n) AS band_size,
           9 * (sum(sum(n)) OVER () - 1) DIV 10 - (sum(sum(n)) OVER (ORDER BY band) - sum(n)) AS wanted
    FROM amounts
    GROUP BY band
), candidates AS (
    SELECT amount, wanted, sum(n) OVER (PARTITION BY band ORDER BY amount) AS reached
    FROM amounts JOIN bands USING (band)
    WHERE wanted >= 0 AND wanted < band_size
)
SELECT encounter_id, patient_id, age, age_group, primary_condition, payer_type,
       department, admit_date, length_of_stay, cost_per_encounter, readmitted_30d
FROM {fact_encounters} JOIN {dim_patients} USING (patient_id)
WHERE cost_per_encounter > (SELECT min(amount) FROM candidates WHERE reached > wanted)
ORDER BY cost_per_encounter DESC, encounter_id
"""

VIEWS = {
    "vw_denial_trend": DENIAL_TREND_SQL,
    "vw_readmission_by_dept": READMISSION_BY_DEPARTMENT_SQL,
    "vw_engagement_by_payer": ENGAGEMENT_BY_PAYER_SQL,
    "vw_high_cost_encounters": HIGH_COST_ENCOUNTERS_SQL,
}


def register_view(spark: SparkSession, name: str, **tables: DataFrame) -> DataFrame:
    """Register ``name`` as a temporary view over ``tables`` and return its DataFrame."""
    view = spark.sql(VIEWS[name], **tables)
    view.createOrReplaceTempView(name)
    return view


def run_vw_denial_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly denials and the gap between billed and approved amounts."""
    return register_view(
        spark, "vw_denial_trend", kpi_monthly_summary=read_summary(spark, data_dir)
    )


def run_vw_readmission_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by 30-day readmission rate, with average length of stay and cost."""
    return register_view(
        spark,
        "vw_readmission_by_dept",
        fact_encounters=read_encounters(spark, data_dir),
    )


def run_vw_engagement_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payers by total encounter cost, with distinct patients, average length of stay and readmissions."""
    patients = read_patients(spark, data_dir)
    encounters = read_encounters(spark, data_dir)
    return register_view(
        spark,
        "vw_engagement_by_payer",
        dim_patients=patients,
        fact_encounters=encounters,
    )


def run_vw_high_cost_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List encounters above the exact 90th cost percentile in descending cost order, with patient attributes."""
    patients = read_patients(spark, data_dir)
    encounters = read_materialized_encounters(spark, data_dir)
    return register_view(
        spark,
        "vw_high_cost_encounters",
        dim_patients=patients,
        fact_encounters=encounters,
    )
