"""Dashboard drill-down queries against the published star schema's catalog views."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlight.jobs.warehouse import quoted
from wardlight.operators.shape import union_by_name
from wardlight.operators.skew import lookup, bloom_prefilter_if_large
from wardlight.plans.star import StarSchema
from wardlight.schemas import AMOUNT_COLUMNS, CATEGORY_COLUMNS, STAR_SCHEMAS, Entity
from wardlight.sources.loads import get_latest_load_path


def register_star_views(spark: SparkSession, star_dir: str, schema: str) -> StarSchema:
    """Create or replace the four views in the catalog ``schema`` over the latest complete load, and return them.

    Each view selects from a load-specific table. Views are replaced only after all four tables are registered, so
    SQL users never see a missing or partially written table.
    """
    load_path, schema = get_latest_load_path(spark, star_dir), quoted(schema)
    load_tables = {
        name: f"{schema}.{name}_{load_path.rpartition('/')[2].replace('-', '_')}"
        for name in STAR_SCHEMAS
    }
    partitioned_tables = {entity.table for entity in CATEGORY_COLUMNS}
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name, table in load_tables.items():
        partition_clause = (
            "PARTITIONED BY (month)" if name in partitioned_tables else ""
        )
        ddl = f"CREATE TABLE IF NOT EXISTS {table} ({STAR_SCHEMAS[name].toDDL()}) USING parquet {partition_clause}"
        spark.sql(f"{ddl} LOCATION :path", args={"path": f"{load_path}/{name}"})
        if partition_clause:
            spark.catalog.recoverPartitions(table)
    for name, table in load_tables.items():
        columns = ", ".join(STAR_SCHEMAS[name].names)
        spark.sql(
            f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT {columns} FROM {table}"
        )
    return StarSchema(*(spark.table(f"{schema}.{name}") for name in StarSchema._fields))


@dataclass(frozen=True)
class DrillDownFilter:
    """Filter values for a drill-down. An omitted value matches nothing, and ``days`` is an inclusive range."""

    month: str | None = None
    days: tuple[date, date] | None = None
    patient_id: str | None = None
    claim_type: str | None = None
    department: str | None = None

    def conditions(self, entity: Entity) -> dict[str, Column]:
        """Return one fact table predicate per lookup, written to allow partition pruning or data skipping."""
        in_date_range = lit(False)
        category_col = CATEGORY_COLUMNS[entity]
        if self.days:
            start, end = (day.isoformat() for day in self.days)
            in_date_range = col("month").between(start[:7], end[:7]) & col(
                entity.date
            ).between(start, end)
        return {
            "month": col("month") == self.month,
            "date": in_date_range,
            "patient": col("patient_id") == self.patient_id,
            "category": col(category_col) == getattr(self, category_col),
        }


def drill_down(star: StarSchema, filters: DrillDownFilter) -> DataFrame:
    """Return one row per ``lookup`` and matching claim or encounter, with the patient's payer.

    Each lookup runs as a separate scan, because combining all four predicates would prevent data skipping.
    """
    records = union_by_name(
        getattr(star, entity.table)
        .filter(condition)
        .select(
            lit(name).alias("lookup"),
            lit(entity.table).alias("table_name"),
            col(entity.key).alias("record_id"),
            "patient_id",
            col(entity.date).alias("event_date"),
            col(category_col).alias("category"),
            col(AMOUNT_COLUMNS[entity]).alias("amount"),
        )
        for entity, category_col in CATEGORY_COLUMNS.items()
        for name, condition in filters.conditions(entity).items()
    )
    payers = star.dim_patients.select("patient_id", "payer_type")
    patient_rows = records.filter("lookup = 'patient'")
    other_rows = records.filter("lookup <> 'patient'")
    enriched = [
        patient_rows.join(
            payers.filter(col("patient_id") == filters.patient_id), "patient_id", "left"
        ),
        lookup(
            other_rows,
            bloom_prefilter_if_large(payers, other_rows, ["patient_id"]),
            ["patient_id"],
            row_id="record_id",
        ),
    ]
    return union_by_name(enriched).select(
        *records.columns[:4], "payer_type", *records.columns[4:]
    )
