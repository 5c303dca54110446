"""The hospital's business definitions: age bands, chronic conditions, long stays and benchmarks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    ltrim,
    regexp_extract,
    repeat,
    unix_date,
    when,
)

# Reporting age bands as (label, min_age, max_age), inclusive. Minors are reported in the first band.
AGE_BANDS = (
    ("18-30", 1, 30),
    ("31-45", 31, 45),
    ("46-60", 46, 60),
    ("61-75", 61, 75),
    ("75+", 76, 120),
)

# Primary conditions that classify a patient as chronic.
CHRONIC_CONDITIONS = ("Diabetes", "Hypertension", "CHF", "COPD")

# The standard claim types.
CLAIM_TYPES = ("Inpatient", "Outpatient", "ER", "Pharmacy", "Lab")
OTHER_CLAIM_TYPE = "Other"

# Placeholder patient ID shared by all unidentified walk-ins.
WALK_IN_PATIENT_ID = "P00001"

LONG_STAY_DAYS = 7
READMISSION_DAYS = 30

# Targets that reports compare against.
BENCHMARK_STAY_DAYS = 4.5
BENCHMARK_READMISSION_PCT = 15
BENCHMARK_COST = 4000
BENCHMARK_DENIAL_PCT = 5


def age_group(age: Column) -> Column:
    """Return the band label for ``age``, or null if it is outside all bands."""
    return coalesce(
        *(
            when(age.between(min_age, max_age), label)
            for label, min_age, max_age in AGE_BANDS
        )
    )


def is_chronic(condition: Column) -> Column:
    """Return whether ``condition`` exactly matches a chronic condition; false if it is null."""
    return coalesce(condition.isin(*CHRONIC_CONDITIONS), lit(False))


def cohort_label(chronic_flag: Column) -> Column:
    """Return the display label for the chronic flag."""
    return when(chronic_flag, "Chronic").when(~chronic_flag, "Non-Chronic")


def is_long_stay(days: Column) -> Column:
    """Return whether a stay lasted a week or more; false if its length is null."""
    return coalesce(days >= LONG_STAY_DAYS, lit(False))


def is_denied() -> Column:
    """Return whether the payer denied the claim; null while it is pending."""
    return ~col("approved")


def decision_status() -> Column:
    """Return the claim status of a payer change log entry: voided, approved, denied or pending."""
    status = (
        when(col("voided"), "voided")
        .when(col("approved"), "approved")
        .when(is_denied(), "denied")
    )
    return status.otherwise("pending")


def standard_claim_type() -> Column:
    """Return the claim type, mapping non-standard types to ``Other``."""
    return when(col("claim_type").isin(*CLAIM_TYPES), col("claim_type")).otherwise(
        OTHER_CLAIM_TYPE
    )


def discharge_day(admit_date: Column, days: Column) -> Column:
    """Return the discharge date as days since the Unix epoch, using BIGINT so no length of stay can overflow it."""
    return unix_date(admit_date).cast("long") + days


def standard_patient_id(spelling: Column) -> Column:
    """Normalize a raw ID such as ``' p42 '`` to ``P`` plus at least five digits; null if it is malformed."""
    digits = regexp_extract(spelling, r"\A *+[Pp]?([0-9]++) *+\z", 1)
    significant_digits = ltrim(digits, lit("0"))
    padding = repeat(lit("0"), 5 - length(significant_digits))
    return when(digits != "", concat(lit("P"), padding, significant_digits))
