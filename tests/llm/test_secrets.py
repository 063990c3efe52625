"""All passwords, keys and tokens in this module are synthetic test data."""

import math
import string
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from latecast.llm.corpus import read_documents
from latecast.llm.secrets import (
    NUM_STATES,
    RandomnessModel,
    generate_labelled_samples,
    masked,
    scan_secrets,
)
from latecast.session import create_small_dataframe
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import read_input_rows, to_sorted_tuples

NEUTRAL_MODEL = RandomnessModel((0.0,) * NUM_STATES**2)
HEX, ACCESS = "0a1b2c3d" * 3, "AKIA" + "TEST" * 4
SAMPLE_SCHEMA = "token string, is_random boolean"


def test_rule_based_detection_matches_reference_implementation(spark):
    random = Random("secrets")
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "'",
        '"',
        " ",
        "=",
        ": ",
        "abc",
        "\n",
        "😀",
    ]
    fragments += [HEX, HEX[1:], ACCESS, "AKIA"]
    texts = [
        *EDGE_CASE_TEXTS,
        "token:token: abcdefgh",
        f'😀 token = "{HEX}"',
        ACCESS[:-1],
        f"{HEX} " * 5000,
        "f" * 100_000,
    ]
    texts += ["".join(random.choices(fragments, k=40)) for _ in range(200)]
    scanned_df = scan_secrets(
        documents(spark, [*enumerate(texts), (None, HEX), (None, HEX)]), NEUTRAL_MODEL
    )
    actual = [
        list(map(tuple, spans))
        for _, spans in to_sorted_tuples(scanned_df, "doc_id", "spans")
    ]
    assert actual == [plain.find_secrets_by_rules(text) for text in (HEX, HEX, *texts)]


def test_log_likelihood_ratio_matches_hand_computed_values(spark):
    samples_df = create_small_dataframe(
        spark,
        [("ab", True), ("aa", False), (None, True), ("", True), ("zz", None)],
        SAMPLE_SCHEMA,
    )
    model = RandomnessModel.train(samples_df, smoothing=0)
    ratios = (
        spark.range(1)
        .select(*[model.mean_log_ratio(lit(token)) for token in ("ab", "aa", "zz")])
        .first()
    )
    assert list(ratios) == pytest.approx(
        [math.log(NUM_STATES + 1) / 2, -math.log(NUM_STATES + 1) / 2, 0]
    )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, small_dir, medium_dir):
    model = RandomnessModel.train(
        generate_labelled_samples(read_documents(spark, small_dir))
    )
    random = Random("keys")
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789abcdef",
    ]
    keys = ["".join(random.choices(alphabet, k=20)) for alphabet in alphabets * 100]
    texts = (row["text"] for row in read_input_rows(medium_dir, "documents")[-200:])
    words = [
        word
        for text in texts
        for word in text.split()
        if word.isascii() and word.isalpha() and len(word) > 5
    ]
    identifiers = [
        separator.join(random.sample(words, 3)) for separator in ("", "_", "-") * 100
    ]
    scanned_df = scan_secrets(
        documents(spark, enumerate(f"é {token}." for token in keys + identifiers)),
        model,
    )
    flagged = [
        spans == [("random", 2, len(text) - 1)]
        for _, text, spans in to_sorted_tuples(scanned_df, "doc_id", "text", "spans")
    ]
    assert sum(flagged[:300]) >= 294 and sum(flagged[300:]) <= 3


def test_flags_short_keys_lowercase_keys_and_uppercase_hex_but_not_plain_words(
    spark, medium_dir
):
    model = RandomnessModel.train(
        generate_labelled_samples(read_documents(spark, medium_dir))
    )
    random = Random("more keys")
    key_formats = [
        (string.ascii_letters + string.digits, 12),
        (string.ascii_lowercase, 24),
        ("0123456789ABCDEF", 16),
    ]
    keys = [
        "".join(random.choices(alphabet, k=length))
        for alphabet, length in key_formats
        for _ in range(200)
    ]
    texts = (row["text"] for row in read_input_rows(medium_dir, "documents"))
    words = " ".join(
        sorted(
            {
                word
                for text in texts
                for word in text.split()
                if word.isalpha() and word.islower()
            }
        )
    )
    scanned_df = scan_secrets(documents(spark, enumerate([*keys, words])), model)
    *key_spans, word_spans = (
        spans for _, spans in to_sorted_tuples(scanned_df, "doc_id", "spans")
    )
    flagged = [
        spans == [("random", 0, len(key))] for key, spans in zip(keys, key_spans)
    ]
    assert (
        min(sum(flagged[start : start + 200]) for start in (0, 200, 400)) >= 194
        and not word_spans
    )


def test_flags_url_password_but_not_short_email_local_part(spark):
    texts = [
        "to qxzvkwjq.7@example.com",
        "ftp://me:qxzvkwjq@example.com",
        "qxzvkwjqqxzvkwjq@example.com",
    ]
    scanned_df = scan_secrets(
        documents(spark, enumerate(texts)), RandomnessModel((2.0,) * NUM_STATES**2)
    )
    assert [spans for _, spans in to_sorted_tuples(scanned_df, "doc_id", "spans")] == [
        [],
        [("random", 9, 17)],
        [("random", 0, 16)],
    ]


def test_masks_config_value_but_not_short_config_key(spark):
    texts = [
        "username=qxzvkwjq",
        '"PASSCODE": "qxzvkwjq"',
        "qxzvkwjqzx==",
        "qXzVkWjQ:x",
    ]
    scanned_df = scan_secrets(
        documents(spark, enumerate(texts)), RandomnessModel((2.0,) * NUM_STATES**2)
    )
    actual = to_sorted_tuples(
        scanned_df.select("doc_id", masked(col("text"), col("spans")).alias("masked"))
    )
    assert [text for _, text in actual] == [
        "username=[SECRET]",
        '"PASSCODE": "[SECRET]"',
        "[SECRET]==",
        "[SECRET]:x",
    ]


def test_threshold_increases_when_held_out_negatives_look_random(spark):
    random = Random("calibration")

    def generate_samples(alphabet: str, count: int, is_random: bool) -> list[tuple]:
        return [
            ("".join(random.choices(alphabet, k=12)), is_random) for _ in range(count)
        ]

    samples = generate_samples("abc", 3000, False) + generate_samples("XYZ", 3000, True)
    clean_threshold, noisy_threshold = (
        RandomnessModel.train(
            create_small_dataframe(spark, rows, SAMPLE_SCHEMA)
        ).min_log_ratio
        for rows in (samples, samples + generate_samples("XYZ", 50, False))
    )
    assert noisy_threshold > clean_threshold + 2


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        None: None,
        "nothing 😀 here": "nothing 😀 here",
        HEX: "[SECRET]",
        f"😀 token = '{HEX}.x' and {ACCESS}\n": "😀 token = '[SECRET]' and [SECRET]\n",
        f"{ACCESS}{HEX} secret:{ACCESS}-{HEX}-end": "[SECRET] secret:[SECRET]",
    }
    scanned_df = scan_secrets(documents(spark, enumerate(cases)), NEUTRAL_MODEL)
    assert (
        dict(
            to_sorted_tuples(
                scanned_df.select(
                    "text", masked(col("text"), col("spans")).alias("masked")
                )
            )
        )
        == cases
    )
