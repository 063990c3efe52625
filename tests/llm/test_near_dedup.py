from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from latecast.llm.components import connected_components
from latecast.llm.minhash import (
    binomial_pmf,
    choose_minhash_config,
    build_shingle_sets,
    sketch,
    prune_candidates,
)
from latecast.llm.near_dedup import drop_near_duplicates, near_duplicate_components
from latecast.session import create_small_dataframe
from tests.llm import plain
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import to_sorted_tuples


def make_near_duplicate_texts() -> dict[int, str | None]:
    """Build exact duplicates, near duplicates on both sides of the threshold, and a chain with dissimilar ends."""
    rng = Random("near")
    base_text = generate_text(rng, 100)
    chain = [generate_text(rng, 100)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[generate_text(Random(1), 30)] * 100,
        *chain,
    ]
    texts += [
        apply_random_edits(rng, base_text, rng.randrange(1, 8)) for _ in range(150)
    ]
    texts += ["a b c d e", "A B C D E f", "p q r s", "p q r s t", "É x", "é x"]
    texts += [generate_text(rng, 40) for _ in range(20)]
    rng.shuffle(texts)
    return dict(enumerate(texts, -50))


def test_components_match_all_pairs_reference(spark, either_method):
    texts = make_near_duplicate_texts()
    expected = plain.find_near_duplicates(texts, 2)
    assert (
        to_sorted_tuples(
            near_duplicate_components(documents(spark, texts), 2, block_shingles=5000)
        )
        == expected
    )

    components = {texts[doc_id]: component for doc_id, _, component, _ in expected}
    assert (
        components["a b c d e"] == components["A B C D E f"]
    ), "four of five shingles are just enough"
    assert (
        components["p q r s"] != components["p q r s t"]
        and components["É x"] != components["é x"]
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(Random(2), 200)
    rows = [
        (5, text),
        (5, text),
        (3, apply_random_edits(Random(3), text, 1)),
        (8, None),
        (9, None),
        (None, "no id"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (7, "b"), (7, "a"), (7, None)])
    )
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        rows[2],
        (7, "a"),
        (8, None),
        (9, None),
    ]
    assert set(CONFLICTING_COLUMNS) < set(deduplicated_df.columns)


def test_long_path_and_large_star_graphs_each_form_one_component(spark):
    path = Random(4).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *[(1000, leaf) for leaf in range(500, 1500)],
        (2000, 2001),
        (2001, 2000),
    ]
    actual = to_sorted_tuples(
        connected_components(
            create_small_dataframe(spark, edges, "left bigint, right bigint")
        )
    )
    roots = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize(
    "threshold, miss_probability", [(0.8, 1e-6), (0.8, 0.05), (0.5, 1e-3), (0.95, 1e-9)]
)
def test_minhash_config_bounds_false_negative_rate(threshold, miss_probability):
    config = choose_minhash_config(5, threshold, miss_probability)
    prune_probability = sum(
        binomial_pmf(n_hashes, n_matches, threshold)
        for n_hashes, min_matches in config.checkpoints
        for n_matches in range(min_matches)
    )
    assert (
        prune_probability > 0
        and (1 - threshold**config.band_hashes) ** config.bands + prune_probability
        <= miss_probability
    )


def test_signatures_estimate_similarity_and_dissimilar_pairs_are_pruned():
    rng = Random(5)
    config = choose_minhash_config(1, 0.8, 1e-6)
    base_text = generate_text(rng, 900, 10**9)
    texts = [base_text] + [
        apply_random_edits(rng, base_text, n_edits)
        for n_edits in (100, 450)
        for _ in range(100)
    ]
    batches = sketch(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})], config
    )
    signatures = np.array(
        [
            np.frombuffer(value.as_py(), "<u2")
            for batch in batches
            for value in batch["signature"]
        ]
    )
    similarity = (signatures == signatures[0]).mean(axis=1)
    assert (similarity[1:101].mean(), similarity[101:].mean()) == pytest.approx(
        (0.8, 1 / 3), abs=0.03
    )
    assert prune_candidates(signatures, 0, np.arange(1, 201), config).tolist() == list(
        range(1, 101)
    )


@given(
    st.lists(st.none() | st.text("aAb\x00é \n", max_size=30), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_hashing_preserves_shingle_intersection_sizes(texts, width):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in build_shingle_sets(pa.array(texts, pa.string()), width)
    ]
    reference_sets = [plain.shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]
