"""Test generic operators against brute-force results and check partition balance under key skew."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, combinations, pairwise
from math import ceil
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    nullifzero,
    spark_partition_id,
    when,
)

from tests.support import assert_same_rows, get_physical_plan, collect_tuples
from wardlight.operators.components import connected_components
from wardlight.operators.cooccurrence import ITEMS_PER_CHUNK, find_frequent_pairs
from wardlight.operators.dedup import keep_first
from wardlight.operators.ordered import (
    as_of_join,
    preceding_count,
    preceding_max,
    aggregate_preceding_rows,
)
from wardlight.operators.ranking import (
    compute_exact_percentiles,
    rank_with_running_total,
    stratified_sample,
)
from wardlight.operators.shape import conform_to_schema
from wardlight.operators.skew import (
    lookup,
    bloom_prefilter,
    detect_skewed_keys,
    with_group_totals,
    bloom_anti_join,
)
from wardlight.schemas import BIGINT, BOOLEAN, TEXT, build_schema

ROWS = 30_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast and AQE disabled, so its eight shuffle partitions can be compared by size."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.fixture(scope="module")
def skewed(cluster):
    """Return a DataFrame whose first third of rows share key 0 and a single date. The last ID is an extreme outlier."""
    return cluster.range(ROWS).selectExpr(
        f"if(id = {ROWS - 1}, {2**62}, id) AS id",
        f"if(id < {ROWS // 3}, 0, 1 + id % 997) AS key",
        f"date_add('2024-01-01', if(id < {ROWS // 3}, 9, int(id % 31))) AS day",
    )


def collect_and_assert_balanced(df) -> list[tuple]:
    """Collect ``df`` and assert that every partition holds under a quarter of the rows (the hot key has a third)."""
    rows = df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4
    return [row[:-1] for row in rows]


def test_keep_first_partially_deduplicates_before_shuffle(skewed):
    deduplicated_df = keep_first(skewed, ["key"], desc("id"))
    assert "Partial" in get_physical_plan(deduplicated_df).partition("Exchange")[2]
    assert collect_tuples(deduplicated_df.filter("key = 0"), "id") == [(ROWS // 3 - 1,)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_balances_skewed_key_and_matches_plain_join(cluster, skewed, how):
    lookup_df = cluster.range(how == "left_anti", 998, 2).selectExpr(
        "id AS key", "-id AS value"
    )
    assert_same_rows(
        collect_and_assert_balanced(
            lookup(skewed, lookup_df, ["key"], row_id="id", how=how)
        ),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_detects_skewed_key_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 20_000)
    df = session.range(3_000_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    (is_skewed_key,) = detect_skewed_keys(df, ["key"], "id")
    assert df.filter(is_skewed_key).count() == 1_000_000


def test_lookup_balances_null_keys(cluster, skewed):
    df = skewed.withColumn("key", nullifzero("key"))
    lookup_df = cluster.range(998).selectExpr("id AS key", "-id AS value")
    assert (
        len(collect_and_assert_balanced(lookup(df, lookup_df, ["key"], row_id="id")))
        == ROWS
    )


def test_lookup_broadcasts_only_small_tables(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS key")
    for size, expect_broadcast in ((10, True), (10**9, False)):
        lookup_df = spark.range(size).selectExpr("id AS key", "-id AS value")
        assert (
            "BroadcastHashJoin"
            in get_physical_plan(lookup(df, lookup_df, ["key"], row_id="id"))
        ) == expect_broadcast


def test_rejects_mismatched_join_key_types(cluster, skewed):
    lookup_df = cluster.range(9).selectExpr("int(id) AS key")
    with pytest.raises(TypeError, match="bigint on one side and int on the other"):
        lookup(skewed, lookup_df, ["key"], row_id="id")
    with pytest.raises(TypeError):
        bloom_prefilter(skewed, lookup_df, ["key"])


def test_group_totals_handle_skewed_null_key(skewed):
    df = skewed.select("id", nullifzero("key").alias("key"))
    groups = defaultdict(list)
    for row_id, key in df.collect():
        groups[key].append(row_id)
    totals = {key: (min(ids), len(ids)) for key, ids in groups.items()}
    result = with_group_totals(
        df, ["key"], row_id="id", lowest=F.min("id"), size=count("*")
    )
    assert_same_rows(
        collect_and_assert_balanced(result),
        [(row_id, key, *totals[key]) for key in groups for row_id in groups[key]],
    )


@pytest.mark.parametrize("keys", ["key >= 0", "key > 0"])
def test_aggregate_preceding_rows_with_and_without_skew(skewed, keys):
    df = skewed.filter(keys)
    expected = []
    running_count = Counter()
    running_max = {}
    for row_id, key, day in sorted(df.collect(), key=lambda row: (row.day, row.id)):
        expected.append((row_id, key, day, running_count[key], running_max.get(key)))
        running_count[key] += 1
        running_max[key] = max(running_max.get(key, 0), row_id % 5003)
    result = aggregate_preceding_rows(
        df,
        "key",
        ["day", "id"],
        row_id="id",
        earlier=preceding_count(),
        top=preceding_max(col("id") % 5003),
    )
    assert_same_rows(collect_and_assert_balanced(result), expected)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_event_or_fallback(cluster, skewed, forward):
    event_dates = {
        key: [
            date(2024, 1, 3) + timedelta(days=7 * week + key % 3) for week in range(3)
        ]
        for key in range(500)
    }
    dated_events = [
        (key, day, str(day)) for key in event_dates for day in event_dates[key]
    ]
    fallbacks = [(key, None, "fallback") for key in (None, *range(0, 998, 2))]
    events = cluster.createDataFrame(
        dated_events + fallbacks, "key long, since date, label string"
    )
    df = skewed.withColumn("day", when(col("id") % 50 > 0, col("day")))

    def expected_label(key, day):
        candidates = [
            since
            for since in event_dates.get(key, [])
            if day and (since >= day if forward else since <= day)
        ]
        return (
            str(candidates[0 if forward else -1])
            if candidates
            else "fallback" if key % 2 == 0 else None
        )

    result = as_of_join(
        df,
        events,
        "key",
        row_id="id",
        row_day=col("day"),
        event_day="since",
        forward=forward,
    )
    expected = [(row_id, expected_label(key, day)) for row_id, key, day in df.collect()]
    assert_same_rows(
        collect_and_assert_balanced(result.select("id", "label")), expected
    )


def test_as_of_join_returns_null_from_latest_event_unless_skip_nulls(spark):
    df = spark.sql("SELECT 1 AS id, 'a' AS key, DATE '2024-01-09' AS day")
    events = spark.sql(
        "VALUES ('a', DATE '2024-01-01', 5), ('a', DATE '2024-01-02', NULL) AS t(key, since, value)"
    )
    for skip_nulls, expected_value in ((False, None), (True, 5)):
        result = as_of_join(
            df,
            events,
            "key",
            row_id="id",
            row_day=col("day"),
            event_day="since",
            skip_nulls=skip_nulls,
        )
        assert collect_tuples(result, "since", "value") == [
            (date(2024, 1, 2), expected_value)
        ]


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(
    cluster, skewed
):
    retained_ids = {
        row_id
        for (row_id,) in collect_tuples(
            bloom_prefilter(skewed, cluster.range(0, 9000, 3), ["id"]), "id"
        )
    }
    assert retained_ids >= set(range(0, 9000, 3))
    assert len(retained_ids) < 3030


def test_ranks_and_running_totals_span_partitions(skewed):
    ordered = sorted(
        collect_tuples(skewed, "key", "id"), key=lambda row: (-row[0], row[1])
    )
    totals = list(accumulate(key for key, _ in ordered))
    ranked = rank_with_running_total(skewed, [desc("key"), "id"], "key")
    assert sorted(
        collect_tuples(
            ranked, "rank", "id", "running_total", "grand_total", "row_count"
        )
    ) == [
        (index + 1, row_id, totals[index], totals[-1], ROWS)
        for index, (_, row_id) in enumerate(ordered)
    ]


def test_exact_percentiles_match_numpy(spark):
    rng = Random(1)
    groups = {
        "spread": [rng.randrange(-50_000, 900_000) for _ in range(700)],
        "flat tariff": [10_000] * 90 + [9_999, 10_001, 999_999_999_999],
        "two": [-1, 77_777],
        None: [5],
    }
    rows = [
        (name, Decimal(cents) / 100, n)
        for name in groups
        for cents, n in Counter(groups[name]).items()
    ]
    frequencies = spark.createDataFrame(rows, "name string, cost decimal(12,2), n long")
    quantiles = {"lowest": 0.0, "third": 0.33, "p90": 0.9, "p99": 0.99, "highest": 1.0}
    assert_same_rows(
        compute_exact_percentiles(
            frequencies, ["name"], "cost", "n", quantiles
        ).collect(),
        [
            (name, len(cents), *np.quantile(cents, list(quantiles.values())) / 100)
            for name, cents in groups.items()
        ],
    )


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(skewed):
    df = skewed.withColumn(
        "stratum",
        expr("CASE WHEN id = 7 THEN 'one' WHEN key > 0 THEN string(key % 3) END"),
    )

    def draw_sample(source_df, seed):
        return set(
            collect_tuples(
                stratified_sample(source_df, ["stratum"], "id", 50, seed),
                "id",
                "stratum",
                "weight",
            )
        )

    sample = draw_sample(df, 1)
    stratum_sizes = dict(df.groupBy("stratum").count().collect())
    assert Counter(stratum for _, stratum, _ in sample) == {
        name: ceil(size / 50) for name, size in stratum_sizes.items()
    }
    assert sum(weight for *_, weight in sample) == pytest.approx(ROWS)
    assert (
        draw_sample(df.repartition(5, "day").sortWithinPartitions(desc("id")), 1)
        == sample
    )
    assert len(draw_sample(df, 2) & sample) < len(sample) / 10
    sampled_ids = sorted(min(row_id, ROWS) for row_id, *_ in sample)
    assert (
        max(
            abs(index / len(sampled_ids) - row_id / ROWS)
            for index, row_id in enumerate(sampled_ids)
        )
        < 2 / len(sampled_ids) ** 0.5
    )


@pytest.mark.parametrize("min_owners", [1, 3])
def test_frequent_pair_counts_are_exact_for_large_baskets(spark, min_owners):
    rng = Random(2)
    codes = [f"c{number}" for number in range(3 * ITEMS_PER_CHUNK)]
    basket_sizes = [
        len(codes),
        180,
        170,
        140,
        70,
        *(rng.randrange(1, 8) for _ in range(200)),
    ]
    baskets = {
        f"o{number}": rng.sample(codes[: 5 * size], size)
        for number, size in enumerate(basket_sizes)
    }
    rows = [
        (owner, item) for owner, items in baskets.items() for item in items + items[:1]
    ] + [(None, "c1"), ("x", None)]
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    assert_same_rows(
        find_frequent_pairs(
            spark.createDataFrame(rows, "who string, code string"),
            "who",
            "code",
            min_owners,
        ).collect(),
        [
            (a, b, support, item_counts[a], item_counts[b], len(baskets))
            for (a, b), support in pair_counts.items()
            if support >= min_owners
        ],
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain, star, cycle = (
        [f"{prefix}{n:03}" for n in range(size)]
        for prefix, size in (("c", 300), ("s", 300), ("y", 9))
    )
    edges = [
        *pairwise(chain),
        *((node, "s150") for node in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges += [("😀", "Ａ"), ("Ａ", "😀"), ("alone", "alone"), ("dangling", None)]
    components = connected_components(
        spark.createDataFrame(edges, "one string, other string"), "one", "other"
    )
    assert_same_rows(
        collect_tuples(components, "node", "smallest", "size"),
        [
            (node, min(nodes), len(nodes))
            for nodes in (chain, star, cycle, ["😀", "Ａ"])
            for node in nodes
        ],
    )


def test_schema_defaults_fill_missing_columns_but_not_nulls(spark):
    df = spark.sql("SELECT '7' AS id, CAST(NULL AS BOOLEAN) AS present, 1 AS surplus")
    schema = build_schema(id=BIGINT, absent=BOOLEAN, present=BOOLEAN, undeclared=TEXT)
    assert collect_tuples(
        conform_to_schema(df, schema, {"absent": True, "present": True})
    ) == [(7, True, None, None)]


def test_bloom_anti_join_is_exact_when_filter_is_saturated(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr("wardlight.operators.skew._FILTER_WORDS", 8)
    df = shuffling_spark.range(1000).selectExpr("nullif(id % 500, 3) AS key")
    result = bloom_anti_join(df, df.filter("key IS NULL OR key % 2 = 0"), ["key"])
    assert sorted(key for (key,) in result.collect()) == sorted(
        [key for key in range(1, 500, 2) if key != 3] * 2
    )
