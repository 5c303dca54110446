"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wardlight.operators.skew import estimate_size_bytes, lookup
from wardlight.workspace import checkpoint_reliably, scratch_tables

_BYTES_PER_TASK = 4 << 20


def connected_components(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per connected ``node``, with the ``smallest`` node and the ``size`` of its component.

    Each iteration merges every node into the node with the lowest hash among itself and its neighbours. A path
    halves per iteration regardless of id order, so the graph shrinks geometrically and the iteration count is
    logarithmic. Neighbours of high-degree nodes are aggregated map-side and never collected into a list.
    Self-loops and edges with a null endpoint are ignored.
    """
    with scratch_tables(raw_edges.sparkSession) as materialize:
        edges = materialize(_deduplicate_edges(raw_edges, src_col, dst_col))
        parent_mappings = []
        for seed in count():
            parent_mappings.append(
                materialize(
                    _find_min_neighbours(edges, seed).coalesce(
                        _estimate_num_partitions(edges)
                    )
                )
            )
            edges = materialize(
                _contract_edges(edges, parent_mappings[-1]).coalesce(
                    _estimate_num_partitions(edges)
                )
            )
            if edges.isEmpty():
                break

        roots = parent_mappings.pop()
        for parents in reversed(parent_mappings):
            parent_to_root = roots.select(
                col("node").alias("parent"), col("parent").alias("root")
            )
            joined_df = lookup(parents, parent_to_root, ["parent"], row_id="node")
            roots = joined_df.select("node", coalesce("root", "parent").alias("parent"))
            roots = materialize(roots.coalesce(_estimate_num_partitions(parents)))

        components = roots.groupBy("parent").agg(
            F.min("node").alias("smallest"), F.count("*").alias("size")
        )
        return checkpoint_reliably(
            lookup(roots, components, ["parent"], row_id="node").drop("parent")
        )


def _estimate_num_partitions(materialized_df: DataFrame) -> int:
    """Derive a partition count from the data size, so task and file counts shrink with the graph."""
    return estimate_size_bytes(materialized_df) // _BYTES_PER_TASK + 1


def _deduplicate_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return (
        edges.filter(col(src_col) != col(dst_col))
        .select(
            least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
        )
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("id"))
        for endpoint in "ab"
    )
    candidate_parents = edges.select(
        explode(array("a", "b")).alias("node"), least(a, b).alias("offer")
    )
    return candidate_parents.groupBy("node").agg(F.min("offer")["id"].alias("parent"))


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    edges = lookup(edges, parents.toDF("a", "parent_a"), ["a"], row_id="b")
    edges = lookup(edges, parents.toDF("b", "parent_b"), ["b"], row_id="a")
    return _deduplicate_edges(edges, "parent_a", "parent_b")
