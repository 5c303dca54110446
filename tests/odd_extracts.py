"""Small synthetic extracts that cover the edge cases the declared schemas allow.

Values come from short lists, so ties, duplicates and overlaps are common. The data is skewed: one patient has
a third of the records, half of those on one day, and one id in each table is heavily duplicated.
"""

import csv
import io
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from wardlight.schemas import CLAIMS, ENCOUNTERS

SKEWED_PATIENT_ID = "P00001"
SKEWED_DATE = date(2024, 6, 30)

# The last two sort differently by code point than by UTF-16 unit.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "None",
    "NULL",
    "\\N",
    'a "b", c',
    '""',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "Ａ",
    "😀",
]

_PATIENT_IDS = [f"P{number:05}" for number in range(1, 61)] + [
    "P1234567",
    "p00007",
    "",
    "😀",
    "Ａ",
    "P0000000042",
]
_UNMATCHED_PATIENT_IDS = [
    " p42 ",
    "42",
    "P0001234567",
    "P00099",
    "0",
    "TMP-42",
    "P٤٢",
    "P42\n",
    "\tP42",
    "P",
    None,
    None,
]
_DAYS = [date(2024, 5, 20) + timedelta(days=n) for n in range(150)] + [
    date(2024, 2, 29),
    date(2025, 1, 1),
]
_AMOUNTS = [
    "0",
    "-5.00",
    "0.01",
    "1.01",
    "1.02",
    "99.99",
    "100",
    "100",
    "100",
    "250.25",
    "9999999999.99",
    "-100.01",
]


class _RandomRowGenerator:
    """Seeded generator of random rows for each extract."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def rarely(self, rare_value, default):
        return rare_value if self.random.random() < 0.12 else default

    def category(self, *values: str) -> str | None:
        edge_case = self.pick(
            None,
            None,
            None,
            values[0].upper(),
            f" {values[0]}",
            f"{values[0]} ",
            "x" * 60,
            *EDGE_CASE_TEXTS,
        )
        return self.rarely(edge_case, self.rarely(edge_case, self.pick(*values)))

    def money(self) -> Decimal | None:
        random_amount = Decimal(self.random.randrange(500_000)) / 100
        return self.rarely(
            None, self.pick(Decimal(self.pick(*_AMOUNTS)), random_amount)
        )

    def patient_and_day(self) -> tuple[str | None, date | None]:
        day = self.rarely(None, self.pick(*_DAYS))
        if self.random.random() < 1 / 3:
            return SKEWED_PATIENT_ID, self.pick(SKEWED_DATE, day)
        return (
            self.rarely(self.pick(*_UNMATCHED_PATIENT_IDS), self.pick(*_PATIENT_IDS)),
            day,
        )

    def moment(self) -> datetime:
        boundaries = (
            datetime(2024, 7, 1),
            datetime(2025, 1, 1),
            datetime(2024, 3, 10, 2, 30),
        )
        boundary = self.pick(*boundaries) - timedelta(microseconds=self.pick(0, 1))
        return self.rarely(
            boundary,
            datetime(2024, 5, 1) + timedelta(hours=self.random.randrange(7000)),
        )

    def coverage(self) -> dict:
        return {
            "primary_condition": self.category(
                "Diabetes", "CHF", "COPD", "Hypertension", "Asthma", "None"
            ),
            "payer_type": self.category("Medicare", "Medicaid", "Commercial"),
        }

    def patient(self) -> dict:
        return {
            "patient_id": self.pick(
                SKEWED_PATIENT_ID, self.pick(*_PATIENT_IDS), self.pick(*_PATIENT_IDS)
            ),
            "age": self.pick(
                None,
                -1,
                0,
                1,
                17,
                30,
                31,
                45,
                46,
                60,
                61,
                75,
                76,
                120,
                121,
                130,
                131,
                2**31 - 1,
            ),
            "gender": self.category("Female", "Male"),
            "enrollment_date": self.rarely(
                None, self.pick(date(2022, 1, 31), self.pick(*_DAYS), self.pick(*_DAYS))
            ),
            **self.coverage(),
        }

    def claim(self) -> dict:
        patient_id, day = self.patient_and_day()
        service = {
            "claim_type": self.category(
                "Inpatient", "Outpatient", "Outpatient", "ER", "Pharmacy", "Lab"
            ),
            "claim_amount": self.money(),
            "diagnosis_code": self.category(*(f"M{number}.1" for number in range(14))),
        }
        fixed_service = {
            "claim_type": "ER",
            "claim_amount": Decimal(100),
            "diagnosis_code": None,
        }
        edge_case_id = self.pick("CLM1", "CLM1", "clm1", "", "C" * 13)
        return {
            "claim_id": self.rarely(edge_case_id, f"CLM{self.random.randrange(2500)}"),
            "patient_id": patient_id,
            "claim_date": day,
            "approved": self.pick(True, True, False, None),
            "approved_amount": self.money(),
            **(fixed_service if day == SKEWED_DATE else service),
        }

    def encounter(self) -> dict:
        patient_id, day = self.patient_and_day()
        return {
            "encounter_id": self.rarely(
                self.pick("ENC1", "ENC1", "ENC1 "), f"ENC{self.random.randrange(1500)}"
            ),
            "patient_id": patient_id,
            "admit_date": date(2023, 12, 31) if day == date(2025, 1, 1) else day,
            "length_of_stay": self.rarely(
                self.pick(None, -1, -(2**31), 33, 70, 4000),
                self.pick(0, 0, 1, 1, 2, 6, 7),
            ),
            "readmitted_30d": self.pick(True, False, False, False, None),
            "discharge_disposition": self.category("Home", "SNF", "Expired"),
            "department": self.category(
                "Emergency", "Emergency", "Cardiology", "Oncology"
            ),
            "cost_per_encounter": self.money(),
        }

    def positions(self, count: int) -> list[int]:
        """Return distinct, sparse, unordered sequence numbers."""
        return [
            2**62,
            -(2**62),
            *self.random.sample(range(-count, 3 * count), count - 2),
        ]

    def delivered(self, make_record, count: int) -> list[dict]:
        return [
            {"ingest_seq": seq, **make_record(), "received_at": self.moment()}
            for seq in self.positions(count)
        ]

    def logged(self, make_change, count: int) -> list[dict]:
        changes = [
            {"change_id": seq, **make_change(), "changed_at": self.moment()}
            for seq in self.positions(count)
        ]
        return changes + self.random.choices(changes, k=count // 5)

    def claim_change(self) -> dict:
        claim_id = self.pick(
            "CLM1",
            f"CLM{self.random.randrange(40)}",
            f"CLM{self.random.randrange(4000)}",
        )
        return {
            **self.rarely({"voided": True}, {**self.claim(), "voided": False}),
            "claim_id": claim_id,
        }

    def patient_change(self) -> dict:
        patient_id, day = self.patient_and_day()
        return {
            "patient_id": patient_id or "P00098",
            "effective_date": day,
            **self.coverage(),
        }

    def link(self, link_id: int) -> dict:
        id_pair = self.pick(*_PATIENT_IDS, "TMP-1"), self.patient_and_day()[0]
        return {
            "link_id": link_id,
            "patient_id": id_pair[0],
            "linked_patient_id": id_pair[1],
            "linked_at": self.moment(),
        }

    def line(self, record: dict, header: list[str]) -> str:
        """Format a record as a CSV line, occasionally malformed on purpose."""
        fields = [
            str(record.get(name)) if record.get(name) is not None else ""
            for name in header
        ]
        malformed_values = (
            "2023-02-29",
            "2024-2-9",
            "1.005",
            "1e3",
            "12345678901",
            " 7",
            "7.",
            ".5",
            "TRUE",
            "yes",
            "٤٢",
        )
        index = self.random.randrange(len(fields))
        fields[index] = self.rarely(
            self.pick(*malformed_values),
            self.rarely(self.pick(*malformed_values), fields[index]),
        )
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            quoting=self.rarely(csv.QUOTE_ALL, csv.QUOTE_MINIMAL),
            lineterminator="",
        )
        writer.writerow(
            field.replace("\n", "")
            for field in self.rarely(self.pick(fields[1:], [*fields, ""]), fields)
        )
        return self.rarely(
            self.pick("", " ", ",".join(header), "," * (len(header) - 1)),
            buffer.getvalue(),
        )

    def files(self, make_record, headers: dict[str, list[str]]) -> list[dict]:
        lines = [(name, ",".join(header)) for name, header in headers.items()]
        lines += [
            (name, self.line(make_record(), headers[name]))
            for name in list(headers)[1:] * 60
        ]
        return [
            {"line_id": line_id, "file_name": name, "line_text": text}
            for line_id, (name, text) in enumerate(lines)
        ]


def generate_edge_case_extracts(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all eight extracts, keyed by extract name."""
    generator = _RandomRowGenerator(seed)
    columns = list(ENCOUNTERS.fields)
    claim_headers = dict.fromkeys(
        ["only header", "a+b %41=c.csv", "../ü/x.csv", "", "007"], list(CLAIMS.fields)
    )
    encounter_headers = {
        "only header": columns,
        "declared": columns,
        "reversed": columns[::-1],
        "older": [
            name
            for name in columns
            if name not in ("readmitted_30d", "discharge_disposition")
        ],
        "annotated": [*columns, "ward_note"],
    }
    return {
        "raw_patients": generator.delivered(generator.patient, 300),
        "raw_claims": generator.delivered(generator.claim, 1500),
        "raw_encounters": generator.delivered(generator.encounter, 900),
        "claim_changes": generator.logged(generator.claim_change, 500),
        "patient_changes": generator.logged(generator.patient_change, 300),
        "patient_links": [generator.link(link_id) for link_id in range(45)],
        "claim_file_lines": generator.files(generator.claim, claim_headers),
        "encounter_file_lines": generator.files(generator.encounter, encounter_headers)[
            ::-1
        ],
    }
