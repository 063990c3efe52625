"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from latecast.session import HOT_KEY_ROWS
from latecast.sources.scratch import Sized, materialize

# Number of hash buckets for hot keys, which bounds the size of the hot key table. A key that collides
# with a hot key is salted unnecessarily but still joins correctly.
HOT_KEY_SLOTS = 1 << 20


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Sized,
    join_keys: Sequence[str],
    how: str = "left",
    count_col: str | None = None,
) -> DataFrame:
    """Join `df` to a lookup table; `how` is 'left', 'inner', 'left_semi' or 'left_anti'.

    The lookup's size is measured first. A small lookup is broadcast to avoid shuffling `df`. A large
    one uses a shuffle join, salting each hot key of `df` across as many tasks as it needs. If a lookup
    column already holds the per-key row count of `df`, pass it as `count_col` to avoid recounting.
    """
    lookup = Sized.of(lookup)
    join_keys = list(join_keys)
    if lookup.fits_broadcast:
        joined_df = df.join(broadcast(lookup.rows), join_keys, how)
    else:
        joined_df = _salted_join(df, lookup.rows, join_keys, how, count_col)
    left_cols = df.columns
    return joined_df.selectExpr(
        *[
            f"`{c}`"
            for c in left_cols + [c for c in joined_df.columns if c not in left_cols]
        ]
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    count_col: str | None,
) -> DataFrame:
    key_hash = xxhash64(
        *[col(key).try_cast(df.schema[key].dataType) for key in join_keys]
    )
    rows_per_task = HOT_KEY_ROWS.of(df.sparkSession)
    if count_col:
        source_df = lookup_df.where(col(count_col) > rows_per_task)
        row_count = F.sum(count_col)
    else:
        source_df, row_count = df, count("*")
    salt_factors_df = source_df.groupBy(key_hash.alias("hash")).agg(
        ceil(row_count / rows_per_task).cast("int").alias("_ways")
    )
    hot_buckets = salt_factors_df.where("_ways > 1").groupBy(
        pmod("hash", lit(HOT_KEY_SLOTS)).alias("_hot_key")
    )
    hot_keys_df = broadcast(materialize(hot_buckets.agg(F.max("_ways").alias("_ways"))))

    def with_salt_factor(input_df: DataFrame) -> DataFrame:
        hashed_df = input_df.withColumn("_hot_key", pmod(key_hash, lit(HOT_KEY_SLOTS)))
        return hashed_df.join(hot_keys_df, "_hot_key", "left").fillna({"_ways": 1})

    # Salt by input partition ID: it spreads even identical rows and is stable across task retries.
    salted_df = with_salt_factor(df).withColumn(
        "_salt", spark_partition_id() % col("_ways")
    )
    replicated_df = with_salt_factor(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), col("_ways") - 1))
    )
    return (
        salted_df.drop("_hot_key", "_ways")
        .join(replicated_df.drop("_hot_key", "_ways"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
