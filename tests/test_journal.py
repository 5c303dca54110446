"""Journal tables: state after each batch, recovery from incomplete writes, and idempotent retries."""

import pytest
from pyspark.sql.functions import col, isnotnull

from tests.support import get_file_mtimes, get_physical_plan, collect_tuples
from wardlight.schemas import BIGINT, TEXT, build_schema
from wardlight.sources.journal import INSERT_SIGN, RETRACT_SIGN, JournalTable

SCHEMA = build_schema(key=TEXT, value=BIGINT)


@pytest.fixture
def rows(shuffling_spark):
    return lambda *pairs: shuffling_spark.createDataFrame(list(pairs), SCHEMA).coalesce(
        1
    )


@pytest.fixture
def table(shuffling_spark, tmp_path):
    return JournalTable(
        shuffling_spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2
    )


def read_table_state(table, through=None) -> dict:
    pairs = collect_tuples(table.read(through))
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def test_new_table_is_empty(table):
    assert table.read().schema == SCHEMA
    assert (read_table_state(table), table.next_batch()) == ({}, 0)


def test_merge_retracts_superseded_rows_with_their_old_values(table, rows):
    table.merge(0, rows(("a", 5), ("a", 6), ("b", 5), (None, 5)), col("value"))
    table.merge(
        1, rows(("a", 5), ("b", 3), ("b", 4), (None, 1), ("c", 9)), col("value")
    )
    assert set(collect_tuples(table.changes(1), "key", "value", "sign")) == {
        ("b", 5, RETRACT_SIGN),
        ("b", 3, INSERT_SIGN),
        (None, 5, RETRACT_SIGN),
        (None, 1, INSERT_SIGN),
        ("c", 9, INSERT_SIGN),
    }
    assert read_table_state(table) == {"a": 5, "b": 3, None: 1, "c": 9}


def test_time_travel_reads_before_and_after_a_snapshot(table, rows, tmp_path):
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2)],
        [("b", None)],
        [("b", 4)],
        [("a", None), ("z", None)],
    ]
    for batch_id, changes in enumerate(batches):
        table.replace(batch_id, rows(*changes), stands=isnotnull("value"))
    assert sorted(path.name for path in tmp_path.glob("snapshot-*")) == [
        "snapshot-1",
        "snapshot-3",
    ]
    expected_states = [
        {"a": 1, "b": 1},
        {"a": 2, "b": 1},
        {"a": 2},
        {"a": 2, "b": 4},
        {"b": 4},
    ]
    assert [read_table_state(table, through) for through in range(5)] == expected_states
    assert all(
        "/snapshot-3/" in path or "/batch-4/" in path
        for path in table.read().inputFiles()
    )


def test_small_batches_are_compacted_without_rewriting_a_large_table(
    table, rows, tmp_path
):
    initial_state = {f"K{i}": i for i in range(20_000)}
    table.commit(0, rows(*initial_state.items()))
    for batch_id in range(1, 7):
        table.replace(
            batch_id,
            rows(("K7", -batch_id), (f"K{batch_id}", None)),
            stands=isnotnull("value"),
        )
    input_dirs = {path.split("/")[-3] for path in table.read().inputFiles()}
    assert input_dirs == {"snapshot-1", "bundle-3", "bundle-5", "batch-6"}
    assert read_table_state(table) == {
        key: value for key, value in initial_state.items() if not 0 < value < 7
    } | {"K7": -6}
    assert read_table_state(table, through=4)["K7"] == -4


def test_scan_is_pruned_to_ranges_around_lookup_keys(table, rows):
    table.commit(
        0, rows(*((f"K{i}", i) for i in range(20_000)), ("no number", 0), (None, 0))
    )
    lookup_keys = ["K99", "K100", "K15000", "K99999", "no number", None]
    pruned_df = table.entries_near(0, rows(*((key, 0) for key in lookup_keys)))
    assert {key for (key,) in collect_tuples(pruned_df, "key")} == {
        *lookup_keys,
        "K0",
    } - {"K99999"}
    assert "_issued" in get_physical_plan(pruned_df).partition("PushedFilters")[2]
    sparse_rows = [(f"K{i}", i) for i in range(0, 20_000, 37)]
    assert set(sparse_rows) <= set(
        collect_tuples(table.entries_near(0, rows(*sparse_rows)), "key", "value")
    )


def test_duplicate_batch_is_skipped_and_out_of_order_batch_is_rejected(
    table, rows, tmp_path
):
    table.commit(3, rows(("a", 1)))
    mtimes_before = get_file_mtimes(tmp_path)
    table.commit(3, rows(("a", 2)))
    with pytest.raises(ValueError, match="out of order"):
        table.commit(2, rows(("a", 3)))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_uncommitted_batch_is_ignored_until_retried(table, rows, tmp_path):
    table.commit(0, rows(("a", 1)))
    table.replace(1, rows(("a", 2), ("half written", 2)))
    (tmp_path / "batch-1" / "_SUCCESS").unlink()
    assert (read_table_state(table), table.next_batch()) == ({"a": 1}, 1)
    table.replace(1, rows(("a", 2)))
    assert read_table_state(table) == {"a": 2}


def test_totals_include_only_changed_keys(table, rows):
    table.commit(0, rows(("a", 1), ("b", 1), (None, 1)))
    assert dict(
        collect_tuples(table.totals_with(1, rows(("a", -1), (None, 2), ("c", 3))))
    ) == {"a": 0, None: 3, "c": 3}


def test_bulk_merge_skips_key_range_pruning(table, rows, monkeypatch):
    table.merge(0, rows(*((f"K{i}", 5) for i in range(500)), (None, 5)), col("value"))
    monkeypatch.setattr(
        JournalTable,
        "_near",
        lambda *_: pytest.fail("searched for the ranges of a bulk"),
    )
    table.merge(
        1,
        rows(*((f"K{i}", 7) for i in range(400, 900)), ("K1", 2), (None, 1)),
        col("value"),
    )
    expected = {f"K{i}": 5 if i < 500 else 7 for i in range(900)}
    assert read_table_state(table) == expected | {"K1": 2, None: 1}
    assert set(
        collect_tuples(
            table.changes(1).filter(col("sign") == RETRACT_SIGN), "key", "value"
        )
    ) == {("K1", 5), (None, 5)}
    assert not table.is_bulk(2, rows(("K2", 0)))
