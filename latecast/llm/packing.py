"""Pack tokenized documents into context windows that each hold the target mix of sources.

Each source is a queue of its documents' tokens, scheduled into windows by deficit round-robin. To run in
parallel, the schedule is partitioned into lanes. By the start of lane b a queue has accrued b quanta: the
integer part is the number of tokens already scheduled, and the fractional part is its initial deficit. Each lane
can therefore derive its tokens and deficits independently, and it completes the previous lane's partial window.

Planning uses only document lengths. Token ids are written once and shuffled once, to be sliced into pieces.
"""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from latecast.errors import InvalidSetting
from latecast.llm.mixing import with_weights
from latecast.llm.round_robin import (
    PIECE_SCHEMA,
    PLACEMENT_SCHEMA,
    slice_documents,
    schedule_lane,
)
from latecast.llm.tokens import choose_id_dtype, tokenize
from latecast.operators.joins import lookup_join
from latecast.operators.ranking import (
    number_rows_distributed,
    number_rows,
    running_totals,
    running_totals_distributed,
)
from latecast.sources.scratch import materialize, releases_scratch

INTEGER_DECIMAL_TYPE = "decimal(38, 0)"
# User-supplied weights are scaled to integers up to this value so that all lane boundaries are exact.
WEIGHT_SCALE = 10**6


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    proportions: Mapping[str | None, float] | None = None,
    lane_windows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    Output columns: doc_id, source, copy, doc_tokens, start, length, sequence_id, offset and ids.

    Each document is encoded with the local `tokenizer_file` and terminated by `end_id`. Every token belongs to
    exactly one piece and is stored in `ids` as a little-endian uint32. Pieces fill their sequence contiguously
    from offset 0, and every sequence but the last has `window` tokens. Each sequence matches the given token
    `proportions` to within a few tokens until a source is exhausted; a source without a proportion raises
    `InvalidSetting`. Proportions default to those of the input, so that no source runs out early.

    A null text is treated as empty and packs as just `end_id`. A null source is treated as a separate source.
    Every row is packed: rows with duplicate or null ids are distinguished by `copy`, numbered from 0. Within a
    source, documents are ordered by a seeded hash. Other columns are ignored. Empty input yields empty output.
    """
    if window < 1 or lane_windows < 1:
        raise InvalidSetting("window and lane_windows must be positive")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    dtype = choose_id_dtype(definition, end_id)
    texts = docs.select(
        col("doc_id").cast("bigint"),
        "source",
        xxhash64("text").alias("content"),
        "text",
    )
    tokenized = texts.mapInArrow(
        lambda batches: tokenize(batches, broadcast, end_id, dtype),
        "doc_id bigint, source string, content bigint, doc_tokens bigint, ids binary",
    )
    tokenized = materialize(tokenized.withColumn("row", monotonically_increasing_id()))

    plan = _plan_packing(
        tokenized.drop("ids"), window, proportions, window * lane_windows, seed
    )
    planned = tokenized.join(plan.hint("merge"), "row")
    pieces = planned.mapInArrow(
        lambda batches: slice_documents(batches, dtype), PIECE_SCHEMA
    )
    position_columns = {
        "sequence_id": expr(f"place div {window}"),
        "offset": col("place") % window,
    }
    return pieces.withColumns(position_columns).select(
        *pieces.drop("place", "ids").columns, *position_columns, "ids"
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: sequence_id, n_tokens, piece_offsets (for the attention mask) and ids.

    A short sequence is padded to `window`, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    n_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(window).cast("int")
    )
    padded_ids = rpad(ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumns(
        {"piece_offsets": col("pieces.offset"), "ids": padded_ids}
    ).drop("pieces")


@releases_scratch
def _plan_packing(
    lengths: DataFrame,
    window: int,
    proportions: Mapping | None,
    lane_tokens: int,
    seed: int,
) -> DataFrame:
    """Compute the `copy` number and `pieces` for each `row` of the tokenized table."""
    numbered = number_rows_distributed(lengths, ["doc_id"], ["source", "content"])
    entries = numbered.selectExpr(
        "row", "doc_id", "doc_tokens", "struct(source) AS key", "position - 1 AS copy"
    )
    order_by = [xxhash64("doc_id", "copy", lit(seed)), "doc_id", "copy"]
    queued = running_totals_distributed(entries, ["key"], order_by, ["doc_tokens"])
    segments = _split_at_lane_boundaries(
        lookup_join(
            queued, _build_source_queues(lengths, proportions, seed), ["key"], "inner"
        ),
        lane_tokens,
    )

    lanes = segments.groupBy("lane").agg(
        F.sum("length").alias("tokens"), count("*").alias("rows")
    )
    lanes = running_totals(lanes, [], ["lane"], ["tokens"])
    lanes = lanes.selectExpr("lane", "rows", "running_tokens - tokens AS lane_start")
    lane_segments = lookup_join(segments, lanes, ["lane"], "inner", "rows")
    # The data is small but slow to schedule, so set the partition count to stop Spark from coalescing partitions.
    lane_segments = lane_segments.repartition(
        int(lengths.sparkSession.conf.get("spark.sql.shuffle.partitions")), "lane"
    )
    pieces = lane_segments.groupBy("lane").applyInArrow(
        lambda lane: schedule_lane(lane, window), PLACEMENT_SCHEMA
    )
    return pieces.groupBy("row", "copy").agg(
        collect_list(struct("start", "length", "place")).alias("pieces")
    )


def _build_source_queues(
    lengths: DataFrame, proportions: Mapping | None, seed: int
) -> DataFrame:
    """Return each source's `queue` number, integer `weight` out of `total_weight`, and initial `credit`.

    The credit is less than one token. It staggers sources with under one token per lane so that they are not
    all scheduled at once.
    """
    sources = lengths.groupBy(struct("source").alias("key")).agg(
        F.sum("doc_tokens").alias("weight")
    )
    if proportions is not None:
        weighted = with_weights(sources.drop("weight"), proportions)
        if unweighted := weighted.where("weight = 0").first():
            raise InvalidSetting(
                f"every row is packed, so source {unweighted.key.source!r} needs a proportion too"
            )
        scaled_weight = F.round(
            col("weight") * WEIGHT_SCALE / max(proportions.values())
        ).cast("bigint")
        sources = weighted.withColumn("weight", greatest(scaled_weight, lit(1)))
    queues = number_rows(sources, [], ["key"]).selectExpr(
        "key", "position AS queue", "weight"
    )
    with_total = queues.withColumn("total_weight", queues.agg(F.sum("weight")).scalar())
    return with_total.withColumn(
        "credit", pmod(xxhash64("key", lit(seed)), col("total_weight"))
    )


def _split_at_lane_boundaries(queued: DataFrame, lane_tokens: int) -> DataFrame:
    """Split each document into one segment per lane that it spans."""
    total = col("total_weight").cast(INTEGER_DECIMAL_TYPE)
    credit = col("credit")
    quantum = col("weight").cast(INTEGER_DECIMAL_TYPE) * lane_tokens
    doc_end = col("running_doc_tokens")
    doc_start = doc_end - col("doc_tokens")

    def get_lane(token_offset: Column) -> Column:
        return _int_div((token_offset + 1) * total - credit - 1, quantum)

    # A lane with any of this queue's tokens has at least `step` of them, so this stride never skips a lane.
    step = greatest(_int_div(quantum, total), lit(1))
    lanes = array_distinct(
        transform(
            array_append(sequence(doc_start, doc_end - 1, step), doc_end - 1), get_lane
        )
    )
    accrued = col("lane") * quantum + credit
    start = greatest(doc_start, _int_div(accrued, total))
    stop = least(doc_end, _int_div(accrued + quantum, total))
    segment_columns = {
        "queue_start": start,
        "start": start - doc_start,
        "length": stop - start,
        "deficit": (accrued % total).cast("double") / col("total_weight"),
    }
    segments = queued.withColumn("lane", explode(lanes)).withColumns(segment_columns)
    return materialize(
        segments.select("lane", "queue", "weight", "row", "copy", *segment_columns)
    )


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
