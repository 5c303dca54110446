"""Pipeline from raw documents to training token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``labels`` and ``benchmark``
tables. All stages but the last return rows of ``docs`` with the input columns unchanged, regardless of their names.
Every stage treats null text as empty, treats all null ids as the same id, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from wardlight.llm.corpus import deduplicate_documents, read_table
from wardlight.llm.jaccard_join import jaccard_components
from wardlight.llm.quality_classifier import ACCEPT_THRESHOLD, train_classifier
from wardlight.llm.queries import (
    find_benchmark_contamination,
    read_training_labels,
    build_production_mix,
    write_and_verify_tokens,
)
from wardlight.operators.skew import bloom_anti_join
from wardlight.sources.files import write_table
from wardlight.workspace import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that score below the quality classifier's threshold. If there are no labels, all rows are kept."""
    model = train_classifier(docs, read_training_labels(spark, sf_dir, "quality"))
    return docs.filter(model.score() >= ACCEPT_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per connected component of near-duplicate documents.

    Two documents are near-duplicates if their five-word shingles have a Jaccard similarity of at least 80%.
    """
    docs = deduplicate_documents(docs)
    components = jaccard_components(docs, shingle_words=5, percent=80)
    return _exclude_documents(
        docs, components.filter(col("doc_id") != col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item, along with all rows that have the same id."""
    return _exclude_documents(
        docs, find_benchmark_contamination(docs, sf_dir).filter("contaminated")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the source weights, returning one row per draw, grouped by shard in shuffled order.

    The input is first deduplicated by id. Texts are never truncated: a source's last draw may be partial, and is
    kept in full if it covers at least half of the document and dropped otherwise.
    """
    docs = deduplicate_documents(docs)
    draws = build_production_mix(docs).draws.filter(2 * col("taken") >= col("size"))
    sampled_docs = (
        _pack_documents(docs)
        .toDF("row_id", "row")
        .join(draws, col("row_id").eqNullSafe(col("doc_id")))
    )
    return (
        sampled_docs.repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("row.*")
    )


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every row to token files in input order, and return each row's offset, length and checksum."""
    return write_and_verify_tokens(docs, output_dir)


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``row`` struct of all input columns, to avoid column name collisions in joins."""
    return docs.select(col("doc_id").cast("long"), struct("*").alias("row"))


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return bloom_anti_join(_pack_documents(docs), excluded_docs, ["doc_id"]).select(
        "row.*"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the output of the last stage.

    Each stage's output is written as Parquet under ``output_dir`` (by default a new shared scratch directory) and
    read back as the next stage's input. Token files are written to the ``tokens`` subdirectory.
    """
    output_root = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"output_dir": output_root} if stage is encode else {}
        docs = write_table(
            stage(spark, docs, sf_dir, **options), f"{output_root}/{name}"
        )
    return docs
