"""End-to-end tests of the five pipeline stages on a synthetic corpus with known cases for each stage."""

from collections import Counter

import pyarrow as pa

import corpus_pipeline
from tests.llm.support import documents, edited, random_words, table
from tests.support import collect_tuples


def write_corpus(spark, data_dir, rows, quality_labels, benchmark_items):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, quality_labels, doc_id=pa.int64(), quality=pa.int32()).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_items, item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = {n: " ".join(random_words(n, 200)) for n in range(60)} | {
        60: None,
        61: "",
        62: " ".join(random_words(62, 30_000)),
    }
    low_quality = {n: "$$$ ".join(random_words(n, 200)) for n in range(100, 130)}
    duplicates = {200: clean[1], 201: " ".join(edited(random_words(2, 200), 0, 3))}
    contaminated = {300: " ".join(random_words(300, 100) + random_words(999, 12))}
    texts = (
        clean
        | low_quality
        | duplicates
        | contaminated
        | {None: " ".join(random_words(400, 200))}
    )
    rows = [(n, text, ("a", "b", None)[(n or 0) % 3]) for n, text in texts.items()]
    quality_labels = [(n, int(n in clean)) for n in [*clean, *low_quality]]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*rows, rows[5]],
        quality_labels,
        [(1, " ".join(random_words(999, 30))), (2, None)],
    )

    encoded = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    filtered, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert filtered == Counter([*clean, *duplicates, *contaminated, None, 5])
    assert deduplicated == Counter([*clean, *contaminated, None])
    assert decontaminated == Counter([*clean, None])
    assert set(mixed) <= set(decontaminated) and set(mixed.values()) == {1, 2}
    for df in stage_dfs:
        assert df.columns == documents(spark, []).columns
        assert set(collect_tuples(df, "doc_id", "text", "source")) <= set(rows)
    assert Counter(row.doc_id for row in encoded.collect()) == mixed
    assert list((tmp_path / "out" / "tokens").glob("*.zst"))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
