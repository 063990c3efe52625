import math
from collections import Counter, defaultdict
from random import Random

import pytest

from latecast.errors import InvalidSetting
from latecast.llm.mixing import mix_sources, plan_mix
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import records, to_sorted_tuples

RANDOM = Random("mix")
SOURCES = ["hot"] * 400 + ["Z", "é", "😀", "￿", ""] * 20
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (999, " ", None, "wordless"),
    *[
        (1000 + i, generate_text(RANDOM, RANDOM.choice([5, 5, 40, 300])), None, source)
        for i, source in enumerate(SOURCES)
    ],
]


def test_sources_meet_their_capped_targets(spark, either_method):
    plan = records(
        plan_mix(
            documents(spark, [*ROWS, *ROWS[:5], (None, "no id")]), (5, 2, 1), 1.5, 2
        )
    )
    word_counts = [(doc_id, len(plain.words(text))) for doc_id, text, *_ in ROWS]
    assert sorted((row["doc_id"], row["size"]) for row in plan) == sorted(word_counts)

    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = plain.compute_mix_targets(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    assert 0 < sum(targets[source] < 2 * sizes[source] for source in sizes) < len(sizes)
    for source, rows in rows_by_source.items():
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert all(row["target"] == pytest.approx(targets[source]) for row in rows)
        assert all(
            math.floor(row["expected"])
            <= row["copies"]
            <= math.ceil(row["expected"])
            <= 2
            for row in rows
        )
        assert abs(sum(row["copies"] - row["expected"] for row in rows)) < 1
        sampled_size = sum(row["size"] * row["copies"] for row in rows)
        assert abs(sampled_size - targets[source]) <= max(row["size"] for row in rows)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, ROWS)
    weights = {"hot": 30, "Z": 1, "absent": 5}
    mixed_df = mix_sources(docs, weights, budget=0.6)
    copy_counts = Counter(doc_id for (doc_id,) in to_sorted_tuples(mixed_df, "doc_id"))
    assert copy_counts == dict(
        to_sorted_tuples(
            plan_mix(docs.repartition(7), weights, 0.6).where("copies > 0"),
            "doc_id",
            "copies",
        )
    )
    assert copy_counts != dict(
        to_sorted_tuples(
            plan_mix(docs, weights, 0.6, seed=1).where("copies > 0"), "doc_id", "copies"
        )
    )
    assert set(to_sorted_tuples(mixed_df, "source", "size")) == {
        ("hot", "mine"),
        ("Z", "mine"),
    }
    assert to_sorted_tuples(mixed_df, "doc_id", "copy") == [
        (doc_id, copy)
        for doc_id in sorted(copy_counts)
        for copy in range(copy_counts[doc_id])
    ]


@pytest.mark.parametrize(
    "weights, budget", [((), 1), ((1, -1), 1), ({"a": 0}, 1), ((1,), -1)]
)
def test_rejects_invalid_settings(spark, weights, budget):
    with pytest.raises(InvalidSetting):
        plan_mix(documents(spark, ROWS[:1]), weights, budget)
