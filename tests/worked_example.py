"""A synthetic six-patient dataset, small enough to calculate every metric by hand.

Each extract ends with a duplicate ID that deduplication must drop. Empty fields are read as null.
"""

import io
from datetime import datetime

import pyarrow.csv
from pyspark.sql.pandas.types import to_arrow_schema

from wardlight.schemas import CLAIMS, ENCOUNTERS, PATIENTS

_RECORDS = {
    PATIENTS: """\
P00001,30,Male,Diabetes,Medicare,2022-01-01
P00002,31,Female,None,Commercial,2022-02-01
P00003,75,Female,CHF,Medicare,2022-03-01
P00004,76,Other,,,2022-04-01
P00005,0,Male,COPD,Medicaid,2022-05-01
P00006,131,Male,None,Self-Pay,2022-06-01
P00001,60,Male,None,Self-Pay,2022-07-01
""",
    CLAIMS: """\
CLM000001,P00001,ER,100.00,80.00,True,2023-01-31,I10
CLM000002,P00002,Lab,50.25,0.00,False,2023-01-01,I10
CLM000003,P00004,Inpatient,900.00,700.00,True,2023-02-10,E11.9
CLM000004,P99999,Pharmacy,20.00,,True,2024-01-01,J44.1
CLM000001,P00001,ER,999.00,0.00,False,2023-03-01,I10
""",
    ENCOUNTERS: """\
ENC000001,P00001,2023-01-05,7,True,Home,Cardiology,1000.00
ENC000002,P00001,2023-01-20,6,False,SNF,Cardiology,2000.00
ENC000003,P00002,2023-03-02,1,False,Home,Cardiology,3000.00
ENC000004,P00003,2023-03-15,2,False,Rehab,Oncology,9000.00
ENC000005,P00004,2023-03-31,3,True,AMA,,500.00
ENC000006,P99999,2024-01-01,4,False,Home,Oncology,4000.25
ENC000001,P00001,2023-01-05,14,False,Home,Emergency,1.00
""",
}


def build_example_extracts() -> dict[str, list[dict]]:
    """Return the rows of the three raw extracts in descending ``ingest_seq`` order."""
    extracts = {}
    for entity, csv_text in _RECORDS.items():
        convert_options = pyarrow.csv.ConvertOptions(
            column_types=to_arrow_schema(entity.table_schema),
            null_values=[""],
            strings_can_be_null=True,
        )
        read_options = pyarrow.csv.ReadOptions(column_names=list(entity.fields))
        rows = pyarrow.csv.read_csv(
            io.BytesIO(csv_text.encode()), read_options, convert_options=convert_options
        ).to_pylist()
        raw_rows = [
            {"ingest_seq": seq, "received_at": datetime(2024, 2, 1), **row}
            for seq, row in enumerate(rows)
        ]
        extracts[entity.extract] = raw_rows[::-1]
    return extracts
