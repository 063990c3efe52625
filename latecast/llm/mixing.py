"""Mix sources to target weights by systematic sampling, using only DataFrame operations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    ifnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from latecast.errors import InvalidSetting
from latecast.llm.corpus import (
    deduplicate_by_id,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from latecast.llm.expressions import word_count
from latecast.operators.joins import lookup_join
from latecast.operators.ranking import (
    number_rows,
    running_totals,
    running_totals_distributed,
)
from latecast.session import create_small_dataframe
from latecast.sources.scratch import materialize, releases_scratch

# Either keyed by source name, or a sequence assigned cyclically to the sources in code-point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

# Sum expected copies in fixed point so that the results do not depend on partitioning.
FIXED_POINT = "decimal(18, 12)"


@releases_scratch
def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return each document's copy count in the mix: doc_id, source, size, source_size, target, expected, copies.

    Sizes are in words. A total of `budget` times the corpus size is allocated to sources by weight, each capped
    at `max_repeats` times its own size; any excess is redistributed by weight. Within a source, expected copies
    are accumulated from a single random offset, and a document is emitted once per integer that its interval
    of the running total crosses. Its copy count is therefore its expectation rounded up or down. Because
    documents are sorted by size, a source misses its target by at most the size of its longest document.

    A null source is treated as a separate source, and sources without a weight are not sampled. Null and blank
    texts have size 0 and no copies. Ties in size are broken by a seeded hash of the id. Rows are deduplicated
    by id, and rows with a null id are dropped. Other columns are ignored. Empty input yields empty output.
    """
    if budget < 0 or not 0 < max_repeats < 1e6:
        raise InvalidSetting(
            "budget must not be negative, and max_repeats must lie between 0 and a million"
        )
    deduped = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    sizes = materialize(
        deduped.select(
            "doc_id", struct("source").alias("key"), word_count("text").alias("size")
        )
    )
    sources = with_weights(
        sizes.groupBy("key").agg(F.sum("size").alias("source_size")), weights
    )
    with_targets = lookup_join(
        sizes, _compute_target_words(sources, budget, max_repeats), ["key"], "inner"
    )

    expected = (
        when(col("size") > 0, col("target") / col("source_size"))
        .otherwise(0)
        .cast(FIXED_POINT)
    )
    order_by = ["size", xxhash64("doc_id", lit(seed)), "doc_id"]
    totals = running_totals_distributed(
        with_targets.withColumn("expected", expected), ["key"], order_by, ["expected"]
    )
    offset = (pmod(xxhash64("key", lit(seed)), lit(10**12)) / 1e12).cast(FIXED_POINT)
    interval_end = col("running_expected") + offset
    copies = (floor(interval_end) - floor(interval_end - col("expected"))).cast("int")
    plan = totals.withColumn("copies", copies).withColumn(
        "expected", col("expected").cast("double")
    )
    return plan.select(
        "doc_id", "key.source", "size", "source_size", "target", "expected", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Sample documents according to `plan_mix`, returning one row per copy, numbered from 0 in `copy`.

    Other columns are passed through; an input column named `copy` is overwritten.
    """
    deduped = deduplicate_by_id(
        alias_passthrough_columns(docs, ["doc_id", "text", "source"])
    )
    plan = (
        plan_mix(deduped, weights, budget, max_repeats, seed)
        .where("copies > 0")
        .select("doc_id", "copies")
    )
    sampled = lookup_join(deduped, plan, ["doc_id"], "inner")
    exploded = sampled.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
    return restore_passthrough_columns(exploded, "doc_id", "text", "source", "copy")


def with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add a `weight` column to a DataFrame with one row per `key`, a struct wrapping the source."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or max(values) == 0:
        raise InvalidSetting("weights must not be negative, and one must be positive")
    if isinstance(weights, Mapping):
        weight_lookup = create_small_dataframe(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        weighted = lookup_join(
            sources,
            weight_lookup.select(struct("source").alias("key"), "weight"),
            ["key"],
        )
        return weighted.fillna({"weight": 0.0})
    numbered = number_rows(sources, [], [col("key.source").asc_nulls_last()])
    weight_index = ((col("position") - 1) % len(values)).cast("int")
    return numbered.select(
        *sources.columns,
        lit([float(value) for value in values])[weight_index].alias("weight")
    )


def _compute_target_words(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Compute each source's target word count: the lesser of its cap and its weight times a shared scale factor.

    Sources reach their caps in order of size / weight. Capping only the sources before a given one yields a
    scale that is never too high and is exact for the first uncapped source, so the maximum is the true scale.
    """
    active = sources.where("weight > 0")
    totals = running_totals(
        active,
        [],
        [col("source_size") / col("weight"), "key"],
        ["source_size", "weight"],
    )
    capped_words = max_repeats * (col("running_source_size") - col("source_size"))
    remaining_weight = col("total_weight") - col("running_weight") + col("weight")
    scale = totals.agg(
        F.max((budget * col("total_source_size") - capped_words) / remaining_weight)
    ).scalar()
    target = least(
        float(max_repeats) * col("source_size"), col("weight") * ifnull(scale, lit(0.0))
    )
    return sources.select("key", "source_size", target.alias("target"))
