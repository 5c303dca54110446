"""Edge-case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from wardlight.functions import clinical, dates, display, measures, parsing
from wardlight.schemas import DATE, DOUBLE, BOOLEAN, INTEGER, MONEY, TEXT


@pytest.fixture
def check(spark):
    """Return a helper asserting that ``func`` maps each key of ``cases``, cast to ``arg_types``, to its value."""

    def check_cases(func, arg_types: list[str], cases: dict):
        exprs = (
            func(
                *(
                    lit(value).cast(data_type)
                    for value, data_type in zip(
                        args if len(arg_types) > 1 else [args], arg_types
                    )
                )
            )
            for args in cases
        )
        assert dict(zip(cases, spark.range(1).select(*exprs).first())) == cases

    return check_cases


def test_age_group_boundaries(check):
    cases = {
        0: None,
        1: "18-30",
        30: "18-30",
        31: "31-45",
        60: "46-60",
        61: "61-75",
        120: "75+",
        121: None,
        None: None,
    }
    check(clinical.age_group, ["int"], cases)


def test_flags_are_false_for_missing_values(check):
    check(
        clinical.is_chronic,
        ["string"],
        {"CHF": True, "chf": False, "CHF ": False, "None": False, None: False},
    )
    check(clinical.is_long_stay, ["int"], {6: False, 7: True, -7: False, None: False})


def test_discharge_date_does_not_clamp_or_overflow_for_extreme_stays(check):
    def discharge_date(days):
        return dates.epoch_day_to_date(
            clinical.discharge_day(lit(date(2024, 2, 28)), days)
        ).cast("string")

    days_per_400_years = 146_097
    check(
        discharge_date,
        ["int"],
        {
            2: "2024-03-01",
            25 * days_per_400_years: "+12024-02-28",
            2**31 - 1: None,
            None: None,
        },
    )


def test_patient_id_normalization(check):
    valid_cases = {
        " p42 ": "P00042",
        "0": "P00000",
        "P0001234567": "P1234567",
        "9" * 30: "P" + "9" * 30,
    }
    invalid_cases = dict.fromkeys(
        ["", "P", "TMP-42", "P 42", "P42\n", "\t42", "P٤٢", None]
    )
    check(clinical.standard_patient_id, ["string"], valid_cases | invalid_cases)


def test_month_formatting(check):
    cases = {
        "2024-12-31": "2024-12",
        "0001-01-01": "0001-01",
        "9999-12-31": "9999-12",
        None: None,
    }
    check(dates.month_key, ["date"], cases)
    check(
        lambda day: dates.format_month_number(dates.month_number(day)), ["date"], cases
    )


def test_ties_are_rounded_from_exact_values(check):
    near_tie = ("1005000000000.01", 10**12)
    half_even_cases = {
        ("2.01", 2): 1.0,
        ("2.03", 2): 1.02,
        ("-2.01", 2): -1.0,
        near_tie: 1.01,
        ("1", 0): None,
    }
    half_up_cases = {
        ("2.01", 2): 1.01,
        ("2.03", 2): 1.02,
        ("-2.01", 2): -1.01,
        ("1004999999999.99", 10**12): 1.0,
    }
    check(
        lambda *args: measures.round_half_even(measures.exact_ratio(*args)),
        ["decimal(22,2)", "long"],
        half_even_cases,
    )
    check(
        lambda *args: measures.round_half_up(measures.exact_ratio(*args)),
        ["decimal(22,2)", "long"],
        half_up_cases,
    )


def test_display_formatting(check):
    check(display.as_count, ["long"], {0: "0", 1234567: "1,234,567"})
    check(
        display.as_percent,
        ["double"],
        {18.0: "18.0%", 17.67: "17.67%", 0.1: "0.1%", 1e7: "10000000.0%", None: None},
    )
    check(
        display.as_dollars,
        ["double"],
        {2980.5: "$2,980", 2981.5: "$2,982", 0.0: "$0", None: None},
    )
    check(
        lambda value: display.benchmark_status(value, 5),
        ["double"],
        {5.0: display.STATUS_GOOD, 5.01: display.STATUS_HIGH},
    )


def test_caption_preserves_timestamp_in_session_timezone_dst_gap(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    caption = display.report_caption(
        dates.timestamp_ntz_literal(datetime(2024, 3, 10, 2, 30))
    )
    assert (
        session.range(1).select(caption).first()[0]
        == "Report generated: March 10, 2024 02:30"
    )


def test_csv_fields(check):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""", c ': ["a,b", 'say "hi"', " c "],
        '"","""",\\': ["", '"', "\\"],
        '"' + 'x""' * 5000 + '"': ['x"' * 5000],
    }
    check(parsing.csv_fields, ["string"], cases)


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            MONEY,
            {"-0.5": Decimal("-0.5"), "9999999999.99": Decimal("9999999999.99")},
            ["1.005", "1e3", ".5", " 5"],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "2024-02-09 00:00"],
        ),
        (BOOLEAN, {"TRUE": True, "false": False}, ["yes", "1", "t", "true\n"]),
        (INTEGER, {"-2147483648": -(2**31), "007": 7}, ["2147483648", "7.0", "٧"]),
        (TEXT, {" ": " ", "None": "None"}, [""]),
    ],
)
def test_strict_cast_accepts_only_standard_formats(check, data_type, valid, invalid):
    check(
        lambda text: parsing.strict_cast(text, data_type),
        ["string"],
        valid | dict.fromkeys(invalid),
    )


def test_strict_cast_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="double"):
        parsing.strict_cast(lit("1"), DOUBLE)
