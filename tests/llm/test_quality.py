from random import Random

from latecast.llm.near_dedup import drop_near_duplicates
from latecast.llm.quality import METRIC_COLUMNS, apply_quality_rules
from latecast.sources.scratch import materialize
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import records, to_sorted_tuples


def test_quality_metrics_match_reference(spark):
    rng = Random("quality")
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        generate_text(rng, 49),
        generate_text(rng, 50),
    ]
    texts += [
        f"{generate_text(Random(0), 25)} {generate_text(rng, gap_length)} {generate_text(Random(0), 25)}"
        for gap_length in (49, 50)
    ]
    texts += [
        "\n".join(generate_text(rng, rng.randrange(4), vocab_size) for _ in range(60))
        for vocab_size in range(2, 12)
    ]
    result_df = apply_quality_rules(
        documents(spark, [*enumerate(texts), (3, texts[3]), (None, "no id")])
    )
    rows = [
        (None, "no id"),
        *sorted([*enumerate(texts), (3, texts[3])], key=lambda row: row[0]),
    ]
    expected = [(doc_id, *plain.compute_quality_metrics(text)) for doc_id, text in rows]
    assert (
        to_sorted_tuples(result_df, "doc_id", *METRIC_COLUMNS, "base_failed")
        == expected
    )
    assert set(
        to_sorted_tuples(result_df.where("base_failed"), "kept", "words", "`a.b`")
    ) == {(False, "mine", "mine")}


def test_removes_per_host_boilerplate_and_rejects_depleted_documents(
    spark, either_method
):
    rng = Random("hosts")
    menu = generate_text(rng, 45)
    article = generate_text(rng, 80)
    bodies = {doc_id: generate_text(rng, 60) for doc_id in range(24)}
    hosts = ["shop"] * 8 + [None] * 6 + ["blog"] * 5 + ["news"] * 5
    rows = [
        (doc_id, f"Visited {doc_id} TIMES!\n{body}\n\n42", None, hosts[doc_id])
        for doc_id, body in bodies.items()
    ]
    rows += [
        (100 + i, f"{menu}\n{generate_text(rng, 44 + i % 2)}", None, "shop")
        for i in range(6)
    ]
    rows += [(200 + i, article, None, "shop") for i in range(40)]
    rows += [(300 + i, generate_text(rng, 50), None, "news") for i in range(100)]
    rows.append((400, f"visited times\n{article}", None, "news"))
    result_df = apply_quality_rules(documents(spark, rows))

    results_by_id = {row["doc_id"]: row for row in records(result_df)}
    for doc_id, text, *_ in rows:
        row = results_by_id[doc_id]
        has_boilerplate = doc_id < 14 or 19 <= doc_id < 200 or doc_id == 400
        assert (
            row["text"] == (text.partition("\n")[2] if has_boilerplate else text)
            and row["n_removed_lines"] == has_boilerplate
        )
        assert row["n_removed_words"] == len(plain.words(text)) - len(
            plain.words(row["text"])
        )
        assert row["kept"] == (not row["depleted"]) == (doc_id not in (100, 102, 104))


def test_removes_large_host_boilerplate_and_keeps_clean_docs_and_one_per_near_duplicate_cluster(
    spark,
):
    rng = Random("large host")
    bodies = {doc_id: generate_text(rng, 60) for doc_id in range(3000)}
    footers = [
        footer
        for frequency in (6, 25, 900)
        for footer in [generate_text(rng, 8)] * frequency
    ]
    quotation = generate_text(rng, 8)
    page_template = generate_text(rng, 180)
    bodies |= {doc_id: f"{bodies[doc_id]}\n{quotation}" for doc_id in range(2000, 2005)}
    for first_id, cluster_size in ((4000, 8), (5000, 60)):
        article = "\n".join(generate_text(rng, 30) for _ in range(12))
        bodies |= {
            first_id + i: apply_random_edits(rng, article, 2)
            for i in range(cluster_size)
        }
    article = generate_text(rng, 300)
    bodies |= {6000 + i: f"{article}\n{generate_text(rng, 4)}" for i in range(10)}
    short_bodies = {7000 + i: generate_text(rng, 60) for i in range(7)}
    texts = bodies | {
        doc_id: f"{bodies[doc_id]}\n{footer}" for doc_id, footer in enumerate(footers)
    }
    texts |= {
        doc_id: f"{page_template}\n{body}" for doc_id, body in short_bodies.items()
    }
    texts[4001] += f"\n{footers[0]}"

    result_df = materialize(
        apply_quality_rules(documents(spark, texts)).select("doc_id", "text", "kept")
    )
    assert dict(to_sorted_tuples(result_df, "doc_id", "text")) == bodies | short_bodies
    retained_ids = [
        doc_id
        for (doc_id,) in to_sorted_tuples(
            drop_near_duplicates(result_df.where("kept")), "doc_id"
        )
    ]
    assert retained_ids == [*range(3000), 4000, 5000, 6000]
