"""Helpers for building small test corpora. All texts in this module are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = "label row row_id score size key count shard position line words terms taken secrets set kept part".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "two words",
    "İSTANBUL ıslak ΟΔΟΣ straße no\u00a0break\u2003wide\x1cfile\x85next",
    "emoji \U0001f600 and\x00nul and e\u0301 <|endoftext|> it's #*$%&|<>",
    "again\n\nagain\n \n \nagain\r\nagain",
    "x" * 70_000,
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def random_words(seed: int, length: int, vocabulary: int = 3000) -> list[str]:
    """Generate random words from a skewed distribution in which a few words are very frequent."""
    rng = random.Random(seed)
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(length)]


def edited(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = [
            f"new{rng.randrange(40)}"
        ] * rng.randrange(2)
    return words


def table(spark: SparkSession, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    """Create a three-partition DataFrame from ``rows`` with the given column names and types."""
    schema = pa.schema(columns)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    ).repartition(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and optional ``source``, plus null ``CONFLICTING_COLUMN_NAMES`` columns."""
    df = table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit(None).cast("string"))
    )


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``label``."""
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
