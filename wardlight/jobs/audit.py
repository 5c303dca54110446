"""Record-level diff between two loads of the star schema, used to explain restated metrics."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardlight.operators.shape import union_by_name
from wardlight.operators.skew import is_broadcastable, bloom_prefilter
from wardlight.plans.quality import by_table
from wardlight.plans.star import read_star
from wardlight.schemas import AMOUNT_COLUMNS, ENTITIES, MONEY_TOTAL, Entity
from wardlight.sources.files import write_table
from wardlight.sources.folders import UnfinishedLoadError
from wardlight.sources.loads import iter_complete_loads
from wardlight.workspace import resolve_output_path, materialize_as_table


def _prefilter_unchanged_records(
    old_df: DataFrame, new_df: DataFrame, entity: Entity
) -> list[DataFrame]:
    """Filter both tables to drop most IDs that appear exactly once in each with the same 64-bit checksum.

    Only hashes are shuffled. ``xxhash64`` skips nulls, so the checksum also includes a null flag for each column.
    """
    checksum = xxhash64(*map(isnull, entity.fields), *entity.fields).alias("checksum")
    hashed_dfs = [df.withColumn("_id", xxhash64(entity.key)) for df in (old_df, new_df)]
    checksums_df = union_by_name(
        df.select(
            "_id", checksum, when(isnull(entity.key), 1).otherwise(side).alias("side")
        )
        for df, side in zip(hashed_dfs, (-1, 1))
    )
    is_unchanged = (count("*") == 2) & (F.sum("side") == 0) & (bit_xor("checksum") == 0)
    changed_ids_df = materialize_as_table(
        checksums_df.groupBy("_id")
        .agg(is_unchanged.alias("same"))
        .filter("NOT same")
        .select("_id")
    )
    return [bloom_prefilter(df, changed_ids_df, ["_id"]) for df in hashed_dfs]


def diff_records(old_df: DataFrame, new_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the records ``added``, ``removed`` or ``changed`` in any source column, using null-safe equality.

    ``amount_change`` treats a missing record or amount as 0, so it sums to the change in the table's total.
    Large tables are prefiltered by checksum, which misses a change with a probability of one in 2 ** 64.
    """
    if not (is_broadcastable(old_df) and is_broadcastable(new_df)):
        old_df, new_df = _prefilter_unchanged_records(old_df, new_df, entity)
    old_records_df, new_records_df = (
        df.select(
            col(entity.key).alias("record_id"), struct(*entity.fields).alias(side)
        )
        for df, side in ((old_df, "old"), (new_df, "new"))
    )
    old = col("old")
    new = col("new")
    amount_col = AMOUNT_COLUMNS.get(entity)
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = (
        when(~old[name].eqNullSafe(new[name]), name) for name in sorted(entity.fields)
    )
    amount_change = (
        zeroifnull(new[amount_col]) - zeroifnull(old[amount_col])
        if amount_col
        else lit(None)
    )
    return (
        old_records_df.join(new_records_df, "record_id", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "record_id",
            change_kind.alias("change_kind"),
            when(change_kind == "changed", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            amount_change.cast(MONEY_TOTAL).alias("amount_change"),
        )
    )


def audit_loads(
    spark: SparkSession,
    old_load_dir: str,
    new_load_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the diff of patients, claims and encounters between two loads, and return the written table."""
    stars = [
        read_star(spark, load_dir)._asdict()
        for load_dir in (old_load_dir, new_load_dir)
    ]
    changes = {
        entity.table: diff_records(*(star[entity.table] for star in stars), entity)
        for entity in ENTITIES
    }
    return write_table(
        by_table(changes), resolve_output_path(spark, output_dir, "load_changes")
    )


def audit_latest_load(
    spark: SparkSession, star_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`audit_loads` on the two most recent complete loads in ``star_dir``."""
    load_dirs = list(islice(iter_complete_loads(spark, star_dir), 2))
    if len(load_dirs) < 2:
        raise UnfinishedLoadError(
            f"Fewer than two loads into {star_dir} have finished, so none can be compared."
        )
    return audit_loads(spark, *reversed(load_dirs), output_dir)
