"""Detect benchmark contamination in training documents using a positional index of the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from wardlight.llm.positional_index import PositionalIndex, extract_terms
from wardlight.llm.runtime import steps
from wardlight.operators.skew import lookup
from wardlight.workspace import materialize_as_table


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``item_id`` and ``phrase`` for each distinct sliding window of ``window_words`` terms.

    A shorter item produces a single window, and an empty item produces none.
    """
    items = benchmark.select("item_id", extract_terms("text").alias("terms")).filter(
        size("terms") > 0
    )
    starts = sequence(lit(1), greatest(size("terms") - window_words + 1, lit(1)))
    phrases = transform(
        starts, lambda start: array_join(F.slice("terms", start, window_words), " ")
    )
    return items.select("item_id", explode(phrases).alias("phrase")).distinct()


def find_contamination(
    index: PositionalIndex, benchmark: DataFrame, window_words: int = 10, slop: int = 2
) -> DataFrame:
    """Report the overlap between each indexed row and the windows of ``benchmark`` (item_id, text).

    The same index can be reused for any benchmark. The output columns are:

    - ``doc_id`` and ``n_words``. Rows with a duplicate or null id are reported separately.
    - ``n_hit``: the number of words covered by exact window matches. ``contaminated`` is true if there are any.
    - ``items``: the distinct ids of the exactly matched items, sorted as strings. Items with a null id count
      toward the hits but are not listed.
    - ``n_near``: the number of words covered by matches with up to ``slop`` inserted words, including exact matches.
    """
    row_key = ["segment", "row"]
    with steps(benchmark.sparkSession) as store:
        windows = store(build_benchmark_windows(benchmark, window_words))
        matches = index.search(windows, slop)
        coverage = (
            matches.select(
                *row_key,
                "exact",
                explode(sequence("start", col("end") - 1)).alias("word")
            )
            .groupBy(*row_key, "word")
            .agg(bool_or("exact").alias("exact"))
            .groupBy(*row_key)
            .agg(count_if("exact").alias("n_hit"), count("*").alias("n_near"))
        )
        exact_matches = (
            matches.filter("exact").select(*row_key, "doc_id", "phrase").distinct()
        )
        matched_items = (
            lookup(exact_matches, windows, ["phrase"], row_id="doc_id", how="inner")
            .groupBy(*row_key)
            .agg(sort_array(collect_set(col("item_id").cast("string"))).alias("items"))
        )
        report = (
            index.documents()
            .join(coverage, row_key, "left")
            .join(matched_items, row_key, "left")
            .select(
                "doc_id",
                "n_words",
                zeroifnull("n_hit").alias("n_hit"),
                (zeroifnull("n_hit") > 0).alias("contaminated"),
                coalesce("items", array()).alias("items"),
                zeroifnull("n_near").alias("n_near"),
            )
        )
        return materialize_as_table(report)
