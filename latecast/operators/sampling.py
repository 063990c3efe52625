"""Deterministic random splits and samples with exact sizes, based only on row values and a seed."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    expr,
    last,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from latecast.domain import SEED
from latecast.errors import InvalidSetting, UnusableInput
from latecast.functions.delivery import map_lookup
from latecast.functions.shapes import explode_variants
from latecast.operators.joins import lookup_join
from latecast.operators.ranking import number_rows, running_totals
from latecast.sources.scratch import Sized, materialize

# Each group's rows are counted in 2 ** BUCKET_BITS hash buckets.
BUCKET_BITS = 10
# Far more buckets than there are draws in a few batches, so most buckets are never sampled.
DRAW_BUCKETS = 1 << 18
POST_DELIVERY_COLUMNS = ("delivery_status", "delivery_rating")


def assign_random_splits(
    rows: DataFrame,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    sizes: Callable[[Column], Sequence[Column]],
    seed: int = SEED,
    group_settings: DataFrame | None = None,
) -> DataFrame:
    """Randomly divide each non-null group into splits of exact sizes, adding the zero-based index `part`.

    `sizes` maps a group's row count to the sizes of all splits but the last, which gets the remainder.
    It may reference columns of `group_settings`, a DataFrame with one row per group.

    Rows are ordered by a hash of `id_cols`. A histogram of the hash assigns most rows without a
    shuffle: only the few buckets that span a split boundary are sorted. `rows` is scanned three
    times, so it should be cheap to read.
    """
    bucket_keys = [*group_cols, "_bucket"]
    hashed = rows.withColumn("_draw", xxhash64(lit(seed), *id_cols))
    hashed = hashed.withColumn("_bucket", shiftright("_draw", 64 - BUCKET_BITS))

    group_window = Window.partitionBy(*group_cols)
    buckets = hashed.groupBy(*bucket_keys).agg(count("*").alias("_n"))
    buckets = buckets.withColumns(
        {
            "_start": F.sum("_n").over(group_window.orderBy("_bucket")) - col("_n"),
            "_total": F.sum("_n").over(group_window),
        }
    )
    if group_settings is not None:
        buckets = buckets.join(group_settings, list(group_cols))
    boundaries = {
        f"_cut{i}": boundary
        for i, boundary in enumerate(accumulate(sizes(col("_total"))))
    }

    def get_split_index(rank_sql: str) -> Column:
        return expr(
            " + ".join(f"int({rank_sql} >= {boundary})" for boundary in boundaries)
        )

    buckets = buckets.withColumns(boundaries).withColumn(
        "_is_cut", get_split_index("_start") != get_split_index("_start + _n - 1")
    )
    buckets = Sized.of(buckets.select(*bucket_keys, "_start", "_is_cut", *boundaries))
    interior_rows = lookup_join(
        hashed, buckets.where("NOT _is_cut"), bucket_keys, "inner"
    )
    boundary_rows = lookup_join(hashed, buckets.where("_is_cut"), bucket_keys, "inner")
    boundary_rows = number_rows(boundary_rows, bucket_keys, ["_draw", *id_cols])
    return interior_rows.select(
        *rows.columns, get_split_index("_start").alias("part")
    ).unionByName(
        boundary_rows.select(
            *rows.columns, get_split_index("_start + position - 1").alias("part")
        )
    )


def split_stratified(
    rows: DataFrame,
    stratum: str,
    test_fraction: float = 0.2,
    folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Add stratified `dataset` and `fold` assignments to rows with unique delivery ids.

    Exactly `test_fraction` of each stratum, to the nearest row, is 'test' and has a null fold. The rest
    is 'train', in folds whose sizes differ by at most one. The test set does not depend on `folds`.
    """
    if not 0 <= test_fraction < 1 or folds < 1:
        raise InvalidSetting(
            "the test share must lie in [0, 1) and there must be at least one fold"
        )

    def get_split_sizes(row_count: Column) -> list[Column]:
        test_size = F.round(row_count * test_fraction).cast("bigint")
        return [test_size] + [
            call_function("div", row_count - test_size + fold, lit(folds))
            for fold in range(folds - 1)
        ]

    part = col("part")
    split_cols = {
        "dataset": when(part == 0, "test").otherwise("train"),
        "fold": when(part > 0, part - 1),
    }
    return (
        assign_random_splits(rows, [stratum], ["delivery_id"], get_split_sizes, seed)
        .withColumns(split_cols)
        .drop("part")
    )


def sample_batches(
    deliveries: DataFrame, class_sizes: Mapping[str, int], seeds: Sequence[int]
) -> DataFrame:
    """Sample one randomly ordered batch per seed, with replacement, with `class_sizes` rows per `delayed` value.

    Each draw is a random rank within its class, with rows ordered by hash bucket. The bucket sizes
    map each rank to a bucket, so only the ids in sampled buckets need sorting.
    Columns that are only known after delivery are set to null.
    """
    population = deliveries.where(col("delayed").isin(*class_sizes))
    bucket_keys = ["delayed", "_bucket"]
    ids = population.select(
        "delayed",
        "delivery_id",
        pmod(xxhash64("delivery_id"), lit(DRAW_BUCKETS)).alias("_bucket"),
    )
    bucket_sizes = materialize(ids.groupBy(*bucket_keys).count())
    draws = Sized.of(
        _with_buckets(_sample_ranks(bucket_sizes, class_sizes, seeds), bucket_sizes)
    )

    id_counts = (
        lookup_join(ids, draws, bucket_keys, "left_semi")
        .groupBy(*bucket_keys, "delivery_id")
        .count()
    )
    sampled_ids = lookup_join(
        running_totals(id_counts, bucket_keys, ["delivery_id"], ["count"]),
        draws,
        bucket_keys,
        "inner",
    )
    sampled_ids = sampled_ids.where(
        "_offset BETWEEN running_count - count AND running_count - 1"
    )
    sampled_ids = Sized.of(sampled_ids.select("batch_no", "_place", "delivery_id"))

    source_rows = lookup_join(
        population, sampled_ids, ["delivery_id"], "left_semi"
    ).distinct()
    null_cols = {
        name: lit(None).cast(deliveries.schema[name].dataType)
        for name in POST_DELIVERY_COLUMNS
    }
    batches = (
        number_rows(sampled_ids, ["batch_no"], ["_place"])
        .join(source_rows, "delivery_id")
        .withColumns(null_cols)
    )
    return batches.select("batch_no", col("position").cast("int"), *deliveries.columns)


def _sample_ranks(
    sizes: DataFrame, class_sizes: Mapping[str, int], seeds: Sequence[int]
) -> DataFrame:
    """Return one row per draw, with its `_rank` in its class and a random sort key `_place` for its batch."""
    class_counts = dict(sizes.groupBy("delayed").sum("count").collect())
    if missing_classes := sorted(set(class_sizes) - set(class_counts)):
        raise UnusableInput(
            f"no deliveries to draw for delayed = {', '.join(missing_classes)}"
        )
    class_ranges = [
        sizes.sparkSession.range(size).withColumn("delayed", lit(label))
        for label, size in class_sizes.items()
    ]
    batches = explode_variants(
        {"batch_no": batch_no, "seed": seed} for batch_no, seed in enumerate(seeds, 1)
    )
    draw_hash = xxhash64("seed", "delayed", "id")
    rank = pmod(draw_hash, map_lookup(col("delayed"), class_counts))
    draws = reduce(DataFrame.unionByName, class_ranges).select("*", batches)
    return draws.select(
        "batch_no", "delayed", rank.alias("_rank"), xxhash64(draw_hash).alias("_place")
    )


def _with_buckets(draws: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add each rank's `_bucket` (the last one starting at or before it) and its `_offset` in that bucket."""
    class_window = Window.partitionBy("delayed")
    start_rank = F.sum("count").over(class_window.orderBy("_bucket")) - col("count")
    bucket_starts = sizes.withColumn("_start", start_rank).withColumn(
        "_rank", col("_start")
    )
    rank_window = class_window.orderBy("_rank", asc_nulls_last("_start"))
    bucket_cols = {
        "_bucket": last("_bucket", True).over(rank_window),
        "_offset": col("_rank") - F.max("_start").over(rank_window),
    }
    merged = draws.unionByName(bucket_starts, allowMissingColumns=True).withColumns(
        bucket_cols
    )
    return merged.where("batch_no IS NOT NULL").select(*draws.columns, *bucket_cols)
