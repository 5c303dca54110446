"""Loads and load audits shuffle full rows only for duplicate keys or changed records."""

from tests.support import assert_same_rows, extract, collect_tuples
from wardlight.jobs import audit
from wardlight.operators import dedup
from wardlight.schemas import CLAIMS


def test_dedup_shuffles_only_rows_with_duplicate_keys(shuffling_spark, monkeypatch):
    unique_rows = [(f"K{i}", 0) for i in range(1000)]
    duplicate_rows = [
        ("twice", 2),
        ("twice", 1),
        ("copy", 3),
        ("copy", 3),
        (None, 5),
        (None, 4),
    ]
    shuffled_rows = []
    original_keep_first = dedup.keep_first

    def keep_first_spy(df, *args):
        shuffled_rows.extend(collect_tuples(df))
        return original_keep_first(df, *args)

    monkeypatch.setattr(dedup, "keep_first", keep_first_spy)
    input_df = shuffling_spark.createDataFrame(
        unique_rows + duplicate_rows, "key string, rank int"
    )
    deduplicated_df = dedup.keep_first_in_place(input_df, ["key"], "rank")
    assert_same_rows(
        deduplicated_df.collect(), [*unique_rows, ("twice", 1), ("copy", 3), (None, 4)]
    )
    assert_same_rows(shuffled_rows, duplicate_rows)


def test_diff_fully_compares_only_potentially_changed_records(shuffling_spark):
    common_rows = [
        {"claim_id": claim_id} for claim_id in [None, *map(str, range(1000))]
    ]
    old_rows = [
        {"claim_id": "moved", "claim_type": "X"},
        {"claim_id": "blank"},
        *[{"claim_id": "gone"}] * 2,
    ]
    new_rows = [
        {"claim_id": "moved", "diagnosis_code": "X"},
        {"claim_id": "blank", "claim_type": ""},
        {"claim_id": "new"},
    ]
    load_dfs = [
        extract(shuffling_spark, "raw_claims", common_rows + extra_rows)
        for extra_rows in (old_rows, new_rows)
    ]
    assert [
        df.count() for df in audit._prefilter_unchanged_records(*load_dfs, CLAIMS)
    ] == [5, 4]
    assert_same_rows(
        collect_tuples(
            audit.diff_records(*load_dfs, CLAIMS),
            "record_id",
            "change_kind",
            "changed_columns",
        ),
        [
            ("moved", "changed", "claim_type,diagnosis_code"),
            ("blank", "changed", "claim_type"),
            *((claim_id, "removed", None) for claim_id in ("gone", "gone", None)),
            *((claim_id, "added", None) for claim_id in ("new", None)),
        ],
    )
