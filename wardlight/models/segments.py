"""Patient segmentation by utilization and spend."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from wardlight.plans.population import compute_patient_utilization
from wardlight.plans.star import read_curated_tables
from wardlight.workspace import run_concurrently, checkpoint_reliably

UTILIZATION_MEASURES = ("encounters", "claims", "total_cost", "total_billed")

_GRID_CELLS_PER_STDDEV = 20


def assign_patient_segments(
    utilization: DataFrame, num_segments: int = 5, num_runs: int = 3, seed: int = 42
) -> DataFrame:
    """Add a ``segment`` using k-means on the standardised log measures. Segment 1 has the lowest utilization.

    Centroids are fitted on the weighted cell means of a fine grid, whose size does not grow with the patient count.
    This makes it cheap to run several initialisations and keep the best. Each patient is then assigned to the
    nearest centroid. Measures with zero variance are ignored.
    """
    patients = checkpoint_reliably(
        utilization.select("patient_id", *UTILIZATION_MEASURES)
    )
    log_cols = [
        log1p(greatest(col(name).cast("double"), lit(0.0)))
        for name in UTILIZATION_MEASURES
    ]
    stddev_exprs = (
        when(F.min(log_col) < F.max(log_col), stddev_pop(log_col))
        for log_col in log_cols
    )
    means, stddevs = patients.agg(
        array(*map(avg, log_cols)), array(*stddev_exprs)
    ).first()
    if not any(stddevs):
        return patients.withColumn("segment", lit(1))
    scaled_features = [
        (log_col - mean) / stddev
        for log_col, mean, stddev in zip(log_cols, means, stddevs)
        if stddev
    ]

    grid = checkpoint_reliably(
        patients.groupBy(
            *(floor(feature * _GRID_CELLS_PER_STDDEV) for feature in scaled_features)
        )
        .agg(
            array_to_vector(array(*map(avg, scaled_features))).alias("features"),
            count("*").alias("patients"),
        )
        .select("features", "patients")
    )

    def fit_kmeans(run_index: int) -> KMeansModel:
        return KMeans(
            k=num_segments,
            seed=seed + run_index,
            weightCol="patients",
            maxIter=100,
            tol=2e-3,
        ).fit(grid)

    best_model = min(
        run_concurrently(grid.sparkSession, fit_kmeans, range(num_runs)),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = best_model.clusterCenters()
    clusters_by_utilization = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    clustered_df = best_model.transform(
        patients.withColumn("features", array_to_vector(array(*scaled_features)))
    )
    segment = array_position(lit(clusters_by_utilization), col("prediction")).cast(
        "int"
    )
    return clustered_df.select(*patients.columns, segment.alias("segment"))


def run_patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all patients into five segments by utilization and spend."""
    return assign_patient_segments(
        compute_patient_utilization(*read_curated_tables(spark, data_dir))
    )
