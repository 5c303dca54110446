"""Schemas, keys, validation rules and defaults for every table. Readers never infer types."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Entity:
    """Definition of a record type, covering its raw ``extract`` and its curated ``table``.

    ``fields`` are source columns and ``derived`` columns are added during curation. ``required``, ``ranges`` and
    ``max_lengths`` are the rules used by the audits and the validated load. ``defaults`` fill in missing columns.
    """

    extract: str
    table: str
    key: str
    date: str
    fields: Mapping[str, DataType]
    derived: Mapping[str, DataType]
    categories: tuple[str, ...]
    required: tuple[str, ...]
    ranges: Mapping[str, tuple[int, int | None]]
    max_lengths: Mapping[str, int]
    defaults: Mapping[str, object]

    @property
    def extract_schema(self) -> StructType:
        return build_schema(ingest_seq=BIGINT, **self.fields, received_at=TIMESTAMP)

    @property
    def table_schema(self) -> StructType:
        return build_schema(**self.fields, **self.derived)

    @property
    def stored_schema(self) -> StructType:
        """The published columns plus the ingestion metadata columns, which only analyses read from the files."""
        return build_schema(
            **self.fields, **self.derived, ingest_seq=BIGINT, received_at=TIMESTAMP
        )


PATIENTS = Entity(
    extract="raw_patients",
    table="dim_patients",
    key="patient_id",
    date="enrollment_date",
    fields={
        "patient_id": TEXT,
        "age": INTEGER,
        "gender": TEXT,
        "primary_condition": TEXT,
        "payer_type": TEXT,
        "enrollment_date": DATE,
    },
    derived={"age_group": TEXT, "is_chronic": BOOLEAN},
    categories=("gender", "primary_condition", "payer_type"),
    required=("patient_id", "age", "gender"),
    ranges={"age": (0, 130)},
    max_lengths={
        "patient_id": 10,
        "gender": 10,
        "primary_condition": 50,
        "payer_type": 30,
    },
    defaults={"is_chronic": False},
)

CLAIMS = Entity(
    extract="raw_claims",
    table="fact_claims",
    key="claim_id",
    date="claim_date",
    fields={
        "claim_id": TEXT,
        "patient_id": TEXT,
        "claim_type": TEXT,
        "claim_amount": MONEY,
        "approved_amount": MONEY,
        "approved": BOOLEAN,
        "claim_date": DATE,
        "diagnosis_code": TEXT,
    },
    derived={"month": TEXT, "denial_rate": INTEGER, "net_amount": MONEY},
    categories=("claim_type", "diagnosis_code"),
    required=("claim_id", "claim_type", "claim_amount", "claim_date"),
    ranges={},
    max_lengths={
        "claim_id": 12,
        "patient_id": 10,
        "claim_type": 20,
        "diagnosis_code": 10,
    },
    defaults={"approved": True, "denial_rate": 0},
)

ENCOUNTERS = Entity(
    extract="raw_encounters",
    table="fact_encounters",
    key="encounter_id",
    date="admit_date",
    fields={
        "encounter_id": TEXT,
        "patient_id": TEXT,
        "admit_date": DATE,
        "length_of_stay": INTEGER,
        "readmitted_30d": BOOLEAN,
        "discharge_disposition": TEXT,
        "department": TEXT,
        "cost_per_encounter": MONEY,
    },
    derived={"month": TEXT, "high_los": BOOLEAN},
    categories=("discharge_disposition", "department"),
    required=("encounter_id", "admit_date", "length_of_stay"),
    ranges={"length_of_stay": (0, None)},
    max_lengths={
        "encounter_id": 12,
        "patient_id": 10,
        "discharge_disposition": 20,
        "department": 50,
    },
    defaults={"readmitted_30d": False, "high_los": False},
)

ENTITIES = (PATIENTS, CLAIMS, ENCOUNTERS)

# For each fact table, the category column used for filtering and the amount column used for totals.
CATEGORY_COLUMNS = {CLAIMS: "claim_type", ENCOUNTERS: "department"}
AMOUNT_COLUMNS = {CLAIMS: "claim_amount", ENCOUNTERS: "cost_per_encounter"}

SUMMARY_TABLE = "kpi_monthly_summary"
SUMMARY_FIELDS = {
    "month": TEXT,
    "total_claims": BIGINT,
    "total_billed": MONEY_TOTAL,
    "total_approved": MONEY_TOTAL,
    "denial_count": BIGINT,
    "total_encounters": BIGINT,
    "avg_los": DOUBLE,
    "readmission_count": BIGINT,
    "avg_cost_per_encounter": DOUBLE,
    "readmission_rate": DOUBLE,
    "denial_rate_pct": DOUBLE,
}

STAR_SCHEMAS = {
    **{entity.table: entity.table_schema for entity in ENTITIES},
    SUMMARY_TABLE: build_schema(**SUMMARY_FIELDS),
}

_FILE_LINES_SCHEMA = build_schema(line_id=BIGINT, file_name=TEXT, line_text=TEXT)

EXTRACT_SCHEMAS = {
    **{entity.extract: entity.extract_schema for entity in ENTITIES},
    "claim_changes": build_schema(
        change_id=BIGINT, **CLAIMS.fields, voided=BOOLEAN, changed_at=TIMESTAMP
    ),
    "patient_changes": build_schema(
        change_id=BIGINT,
        patient_id=TEXT,
        payer_type=TEXT,
        primary_condition=TEXT,
        effective_date=DATE,
        changed_at=TIMESTAMP,
    ),
    "patient_links": build_schema(
        link_id=BIGINT, patient_id=TEXT, linked_patient_id=TEXT, linked_at=TIMESTAMP
    ),
    "claim_file_lines": _FILE_LINES_SCHEMA,
    "encounter_file_lines": _FILE_LINES_SCHEMA,
}
