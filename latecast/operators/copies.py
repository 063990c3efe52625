"""Deduplication of large tables without shuffling rows whose key is unique."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from latecast.session import BLOCK_ROWS
from latecast.sources.scratch import Sized, materialize


def deduplicate_rows(
    df: DataFrame, key: str, key_source: DataFrame | None = None
) -> DataFrame:
    """Return distinct rows, suitable for repeated reads. If few `key` values repeat, only their rows are shuffled.

    `key_source` is an optional table that is cheaper to scan and contains each key at least as often as `df`.
    """
    key_source = df if key_source is None else key_source
    key_hash = xxhash64(key)
    if key_source.count() > BLOCK_ROWS.of(df.sparkSession):
        duplicate_keys = Sized.of(
            key_source.groupBy(key)
            .count()
            .where("count > 1")
            .select(key_hash.alias("_repeated"))
        )
        if duplicate_keys.fits_broadcast:
            unique_rows, duplicate_candidates = (
                df.join(
                    duplicate_keys.as_join_side(), key_hash == col("_repeated"), how
                )
                for how in ("anti", "semi")
            )
            return unique_rows.unionByName(materialize(duplicate_candidates.distinct()))
    return materialize(df.distinct())
