"""Models that predict readmissions, denials and costs.

All three are linear models over coarse features, so training rows are aggregated into weighted groups before
fitting, and the cost of an optimiser iteration does not grow with the fact table. Feature hashing needs no
vocabulary and handles nulls and unseen categories. A saved model includes its feature SQL, so
``PipelineModel.load(path)`` can score fact rows that have been joined to the patient dimension.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, exp, expr, lit

from wardlight.functions.clinical import is_denied
from wardlight.functions.measures import sum_or_zero
from wardlight.operators.shape import union_by_name
from wardlight.plans.star import read_curated, read_patients, join_patient_columns
from wardlight.schemas import CLAIMS, ENCOUNTERS, Entity
from wardlight.workspace import (
    resolve_output_path,
    scratch_tables,
    materialize_as_table,
)

# Rows on or after this date are excluded from training so they can measure performance on unseen data.
HOLDOUT_START_DATE = date(2024, 7, 1)

PATIENT_FEATURES = ("age", "gender", "primary_condition", "payer_type")

_NUM_HASHED_FEATURES = 1 << 14

# Ridge (L2) penalty, expressed as the precision of a prior on each weight. Shrinks rare categories towards the mean.
_PRIOR_PRECISION = 4.0

_AGE_DECADES = "CASE WHEN age BETWEEN 0 AND 120 THEN round(age / 10D) - 5 END"
_LOG_STAY = (
    "CASE WHEN length_of_stay >= 0 THEN round(ln(1D + length_of_stay), 1) - 1.2D END"
)
_STAY_CATEGORY = "CASE WHEN length_of_stay = 0 THEN 'same day' WHEN length_of_stay > 30 THEN 'over a month' END"
_LOG_AMOUNT = "CASE WHEN claim_amount > 0 THEN round(2 * ln(claim_amount)) / 2 - 6 END"


@dataclass(frozen=True)
class PredictionTarget:
    """A model's label and features. ``label`` and ``derived`` are SQL; training skips rows with a null label."""

    name: str
    entity: Entity
    label: str
    is_flag: bool
    categories: tuple[str, ...]
    derived: Mapping[str, str]


READMISSION_TARGET = PredictionTarget(
    name="readmission_risk_model",
    entity=ENCOUNTERS,
    label="double(readmitted_30d)",
    is_flag=True,
    categories=(
        "department",
        "discharge_disposition",
        "gender",
        "primary_condition",
        "payer_type",
    ),
    derived={
        "age_decades": _AGE_DECADES,
        "log_stay": _LOG_STAY,
        "stay_kind": _STAY_CATEGORY,
    },
)

DENIAL_TARGET = PredictionTarget(
    name="denial_risk_model",
    entity=CLAIMS,
    label="double(NOT approved)",
    is_flag=True,
    categories=("claim_type", "diagnosis_code", "primary_condition", "payer_type"),
    derived={"log_amount": _LOG_AMOUNT, "uncoded": "diagnosis_code IS NULL"},
)

COST_TARGET = PredictionTarget(
    name="encounter_cost_model",
    entity=ENCOUNTERS,
    label="CASE WHEN cost_per_encounter > 0 THEN ln(cost_per_encounter) END",
    is_flag=False,
    categories=(
        "department",
        "discharge_disposition",
        "primary_condition",
        "payer_type",
    ),
    derived={
        "age_decades": _AGE_DECADES,
        "log_stay": _LOG_STAY,
        "stay_kind": _STAY_CATEGORY,
    },
)

TARGETS = {
    target.name: target for target in (READMISSION_TARGET, DENIAL_TARGET, COST_TARGET)
}


def train_model(training_df: DataFrame, target: PredictionTarget) -> PipelineModel:
    """Fit a model for ``target`` on fact rows joined with their patient features."""
    spark = training_df.sparkSession
    derived_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in target.derived.items()
    )
    feature_transformer = SQLTransformer(
        statement=f"SELECT *, {derived_sql} FROM __THIS__"
    )
    feature_cols = [*target.categories, *target.derived]
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )

    labelled_df = (
        feature_transformer.transform(training_df)
        .withColumn("outcome", expr(target.label))
        .dropna(subset="outcome")
    )
    weighted_df = labelled_df.groupBy(
        *feature_cols, *(["outcome"] if target.is_flag else [])
    ).agg(avg("outcome").alias("label"), count("*").cast("double").alias("weight"))
    # Two rows with null features and negligible weight keep the fit finite on empty or single-class training data.
    pseudo_observations = spark.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1e-3 AS weight"
    )
    with scratch_tables(spark) as materialize:
        weighted_df = union_by_name([materialize(weighted_df), pseudo_observations])
        estimator = (
            LogisticRegression(family="binomial")
            if target.is_flag
            else LinearRegression(solver="l-bfgs")
        )
        reg_param = _PRIOR_PRECISION / weighted_df.agg(sum_or_zero("weight")).first()[0]
        estimator.setParams(
            weightCol="weight", regParam=reg_param, standardization=False, tol=1e-4
        )
        return PipelineModel(
            [feature_transformer, hasher, estimator.fit(hasher.transform(weighted_df))]
        )


def score(model: PipelineModel, df: DataFrame, target: PredictionTarget) -> DataFrame:
    """Add the predicted probability as ``risk`` for a binary target, or ``expected_cost`` otherwise.

    The expected cost is the geometric mean of similar encounters, so it is robust to a few very large bills.
    """
    risk = vector_to_array(col("probability"))[1].alias("risk")
    cost = exp("prediction").alias("expected_cost")
    return model.transform(df).select(*df.columns, risk if target.is_flag else cost)


def read_model_inputs(
    spark: SparkSession, data_dir: str, target: PredictionTarget
) -> DataFrame:
    """Read the claims or encounters for ``target``, joined with their patient features."""
    facts = join_patient_columns(
        read_curated(spark, data_dir, target.entity),
        read_patients(spark, data_dir),
        *PATIENT_FEATURES,
    )
    return facts.select(*target.entity.fields, *PATIENT_FEATURES)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, models_dir: str, target: PredictionTarget
) -> DataFrame:
    """Score new extracts with the model that an earlier run saved under ``models_dir``."""
    model = PipelineModel.load(f"{models_dir}/{target.name}")
    return score(model, read_model_inputs(spark, data_dir, target), target)


def _train_save_and_score(
    spark: SparkSession,
    data_dir: str,
    target: PredictionTarget,
    output_dir: str | None,
    holdout_from: date,
) -> DataFrame:
    """Train on rows dated before ``holdout_from``, save the model, and score all rows. Null dates are held out."""
    is_holdout = coalesce(
        col(target.entity.date) >= holdout_from.isoformat(), lit(True)
    )
    facts = materialize_as_table(
        read_model_inputs(spark, data_dir, target).withColumn("holdout", is_holdout)
    )
    model = train_model(facts.filter(~col("holdout")), target)
    model.write().overwrite().save(resolve_output_path(spark, output_dir, target.name))
    return score(model, facts, target)


def run_readmission_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train and save the 30-day readmission model, then score every encounter."""
    scored_df = _train_save_and_score(
        spark, data_dir, READMISSION_TARGET, output_dir, holdout_from
    )
    return scored_df.select("encounter_id", "holdout", "readmitted_30d", "risk")


def run_denial_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train and save the claim denial model using features known at submission, then score every claim."""
    scored_df = _train_save_and_score(
        spark, data_dir, DENIAL_TARGET, output_dir, holdout_from
    )
    return scored_df.select("claim_id", "holdout", is_denied().alias("denied"), "risk")


def run_encounter_cost_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train and save the encounter cost model, then return the actual and expected cost of every encounter."""
    scored_df = _train_save_and_score(
        spark, data_dir, COST_TARGET, output_dir, holdout_from
    )
    return scored_df.select(
        "encounter_id", "holdout", "cost_per_encounter", "expected_cost"
    )
