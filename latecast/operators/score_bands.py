"""Count concordant pairs, where a positive row scores higher than a negative one, without a global sort.

Scores are binned into bands of roughly equal size. Pairs across bands only need the band totals, so each band
is sorted independently. Scores are pre-aggregated, packed into arrays and grouped by band in a single shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from latecast.domain import SEED
from latecast.session import ship_to_executors

ship_to_executors(__name__)

ROWS_PER_BAND = 1_000_000
# Rows sampled per band to estimate the band edges. The edges only balance the load and never affect the counts.
SAMPLES_PER_BAND = 1_000
BATCHES_PER_PAYLOAD = 50
COUNT_COLUMNS = ("positives", "negatives")


def count_concordant_pairs_by_band(
    df: DataFrame, groups: Sequence[str], row_count: int
) -> DataFrame:
    """Count `positives`, `negatives` and concordant pairs (`wins`, with ties as 0.5) per group and `band`."""
    scored = df.where("score IS NOT NULL").selectExpr(
        *groups,
        "double(score) AS score",
        "int(actual <=> 1) AS positives",
        "int(actual <=> 0) AS negatives",
    )
    n_bands = (
        row_count // ROWS_PER_BAND + df.sparkSession.sparkContext.defaultParallelism
    )
    sample = scored.select("score").sample(
        min(1.0, n_bands * SAMPLES_PER_BAND / row_count), SEED
    )
    edges = np.unique(
        sample.approxQuantile(
            "score", [band / n_bands for band in range(n_bands)], 0.1 / n_bands
        )
    )
    keys = [*groups, "band"]
    key_schema = ", ".join(
        [
            *[f"`{name}` {dtype}" for name, dtype in scored.dtypes if name in groups],
            "band long",
        ]
    )

    def count_band_pairs(score_counts: pa.Table) -> pa.Table:
        return _count_concordant_pairs(keys, score_counts)

    score_counts = scored.mapInArrow(
        partial(_serialise_score_counts, list(groups), edges),
        f"{key_schema}, score array<double>, positives array<long>, negatives array<long>",
    )
    return score_counts.groupBy(*keys).applyInArrow(
        count_band_pairs, f"{key_schema}, positives long, negatives long, wins double"
    )


def _serialise_score_counts(
    groups: list[str], edges: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def aggregate_by(
        table: pa.Table, keys: list[str], value_cols: Sequence[str], agg_func: str
    ) -> pa.Table:
        aggregated = table.group_by(keys, use_threads=False).aggregate(
            [(name, agg_func) for name in value_cols]
        )
        return aggregated.select(
            [*keys, *[f"{name}_{agg_func}" for name in value_cols]]
        ).rename_columns([*keys, *value_cols])

    batches = iter(batches)
    while chunk := list(islice(batches, BATCHES_PER_PAYLOAD)):
        counts = aggregate_by(
            pa.Table.from_batches(chunk), [*groups, "score"], COUNT_COLUMNS, "sum"
        )
        counts = counts.append_column(
            "band", pa.array(edges.searchsorted(counts["score"].to_numpy()))
        )
        yield from aggregate_by(
            counts, [*groups, "band"], ["score", *COUNT_COLUMNS], "list"
        ).to_batches()


def _count_concordant_pairs(keys: list[str], score_counts: pa.Table) -> pa.Table:
    scores, *counts = (
        score_counts[name].combine_chunks().flatten().to_numpy()
        for name in ("score", *COUNT_COLUMNS)
    )
    dense_ranks = np.unique(scores, return_inverse=True)[1]
    positives, negatives = (np.bincount(dense_ranks, weights) for weights in counts)
    concordant_pairs = (positives * (negatives.cumsum() - negatives / 2)).sum()
    totals = {
        "positives": [int(positives.sum())],
        "negatives": [int(negatives.sum())],
        "wins": [concordant_pairs],
    }
    return pa.table({key: score_counts[key][:1] for key in keys} | totals)
