"""Entry points that run each corpus operator with production parameters on the full tables of a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from wardlight.llm.chat_format import (
    format_conversations,
    parse_turns,
    extract_trained_text,
)
from wardlight.llm.corpus import is_held_out, read_table, select_training_labels
from wardlight.llm.decontamination import find_contamination
from wardlight.llm.jaccard_join import jaccard_components
from wardlight.llm.line_dedup import remove_repeated_lines
from wardlight.llm.mixing import MixResult, assign_cyclic_weights, mix_sources
from wardlight.llm.positional_index import PositionalIndex
from wardlight.llm.quality_classifier import ACCEPT_THRESHOLD, train_classifier
from wardlight.llm.quality_rules import apply_rules, train_logistic_model
from wardlight.llm.token_store import read_tokens, write_tokens
from wardlight.llm.toxicity import predict_severity, train_severity_model
from wardlight.workspace import resolve_output_path, scratch_folder

TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_name: str
) -> DataFrame:
    """Read the training split of the ``label_name`` labels."""
    return select_training_labels(read_table(spark, data_dir, "labels"), label_name)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the subword classifier, and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_classifier(docs, read_training_labels(spark, data_dir, "quality"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document, and apply the fixed rules and the calibrated model."""
    docs = read_table(spark, data_dir, "documents")
    return apply_rules(
        docs,
        train_logistic_model(docs, read_training_labels(spark, data_dir, "quality")),
    )


def write_and_verify_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files, then read them back and return each document's offset, length and checksum.

    ``tokenizer_dir`` is the directory containing the tokenizer definition. It defaults to ``$TOKENIZER_DIR``.
    """
    output_path = resolve_output_path(docs.sparkSession, output_dir, "tokens")
    write_tokens(
        docs,
        output_path,
        str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)),
        EOS_TOKEN_ID,
    )
    tokens = read_tokens(docs.sparkSession, output_path)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def run_token_output(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize all documents into token files ordered by id, and verify the written files."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    by_id = asc_nulls_last("doc_id")
    sorted_docs = docs.repartitionByRange(by_id).sortWithinPartitions(by_id, "text")
    return write_and_verify_tokens(sorted_docs, output_dir, tokenizer_dir)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=90
    )


def build_production_mix(docs: DataFrame) -> MixResult:
    """Sample 1.5 times the corpus with round-robin source weights 5, 2, 1, using each document at most twice."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), total_ratio=1.5, max_epochs=2
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight, and return the number of words sampled from each document."""
    return build_production_mix(read_table(spark, data_dir, "documents")).documents


def find_benchmark_contamination(
    docs: DataFrame, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index ``docs`` and search them for the ten-word n-grams of the benchmark table in ``data_dir``.

    The index is retained only if ``output_dir`` is set.
    """
    with scratch_folder(docs.sparkSession) as scratch_dir:
        index = PositionalIndex.build(
            docs, f"{output_dir or scratch_dir}/positional_index"
        )
        return find_contamination(
            index, read_table(docs.sparkSession, data_dir, "benchmark")
        )


def run_decontamination(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and hash of the matched items."""
    return find_benchmark_contamination(
        read_table(spark, data_dir, "documents"), data_dir, output_dir
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every line that shares 80% of its words with an earlier line of the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def format_and_verify_chats(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse the output and hash each conversation's turns and loss-masked text.

    SHA-256 cannot be computed from partial aggregates, so unlike the formatting, this check collects all parts of a
    conversation into one row.
    """
    parts = format_conversations(turns).withColumn("turns", parse_turns(col("text")))
    turn_texts = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    trained_text = extract_trained_text(col("text"), col("loss_mask"))
    parsed_part = struct(
        "part",
        array_join(turn_texts, "").alias("spoken"),
        trained_text.alias("trained"),
    ).alias("part")
    return (
        parts.select(
            "conv_id",
            size("turns").alias("turns"),
            length("text").alias("chars"),
            parsed_part,
        )
        .groupBy("conv_id")
        .agg(
            F.sum("turns").alias("n_turns"),
            F.sum("chars").alias("formatted_chars"),
            sort_array(collect_list("part")).alias("parts"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha2(array_join("parts.spoken", ""), 256).alias("turns_sha256"),
            length(array_join("parts.trained", "")).cast("long").alias("loss_chars"),
            sha2(array_join("parts.trained", ""), 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's severity: 0 for non-toxic, or 1 to 3 for the toxic tertiles, from mildest to worst."""
    docs = read_table(spark, data_dir, "documents")
    return predict_severity(
        docs,
        train_severity_model(
            docs, read_training_labels(spark, data_dir, "toxic"), split_toxic_into=3
        ),
    )
