"""Corpus table access and helpers shared by all corpus operators."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from wardlight.operators.dedup import keep_first
from wardlight.sources.files import get_extract_path

# Words are delimited by ASCII whitespace. Terms are also delimited by ASCII punctuation and require A-Z lowercased.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(get_extract_path(data_dir, name))


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Make text safe to pass to Python: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(text))


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout split, whose labels are reserved for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def select_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select ``doc_id`` and ``label_col`` (as ``label``) from the rows that are not held out."""
    return labels.filter(~is_held_out()).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Keep the highest label for each document, ignoring null labels and ids."""
    return (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, including null: the row whose text sorts first, with nulls last.

    Ids are almost always unique, in which case the texts are not shuffled at all.
    """
    if docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    wrapped = docs.select("doc_id", struct("*").alias("row"))
    return keep_first(
        wrapped, ["doc_id"], asc_nulls_last("row.text"), to_json("row")
    ).select("row.*")


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text bytes in a classifier's training sample."""

    rows: int = 4000
    text_bytes: int = 16 << 20


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Sample texts and their labels by a hash of the id, so the result is independent of partitioning.

    Texts larger than 1/16 of the byte limit are excluded; no text is truncated.
    """
    sample_order = [xxhash64("doc_id"), "doc_id"]
    candidates = deduplicate_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    examples = (
        docs.select("doc_id", sanitize_utf8().alias("text"))
        .join(broadcast(candidates.orderBy(*sample_order).limit(limits.rows)), "doc_id")
        .transform(keep_first, ["doc_id"], "text")
        .filter(octet_length("text") <= limits.text_bytes // 16)
        .withColumn(
            "bytes_so_far",
            F.sum(octet_length("text")).over(Window.orderBy(*sample_order)),
        )
        .filter(col("bytes_so_far") <= limits.text_bytes)
        .select("text", "label")
        .toArrow()
    )
    return examples["text"].combine_chunks(), examples["label"].to_numpy()
