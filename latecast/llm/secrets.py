"""Detect and mask secrets with regex rules and a token randomness model, using only DataFrame operations.

Two first-order character Markov models, one for random strings and one for ordinary identifiers, are trained
on labelled samples. A token is flagged as a secret if its log-likelihood ratio (random vs. ordinary) exceeds
a threshold calibrated on a holdout set.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    array_remove,
    array_repeat,
    col,
    concat,
    concat_ws,
    elt,
    exists,
    explode,
    flatten,
    get,
    ifnull,
    initcap,
    inline,
    lit,
    percentile,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    substring,
    transform,
    translate,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from latecast.functions.shapes import compute_once, record
from latecast.functions.text import null_to_empty
from latecast.llm.corpus import (
    bounded_sample,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from latecast.llm.expressions import let, prefix_sums
from latecast.sources.scratch import materialize


class SecretRule(NamedTuple):
    """A regex rule for detecting one kind of secret.

    The secret is capture group `group`, which must end where the match ends and have at least `min_length`
    characters. The reported span covers only the secret, or the entire match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    SecretRule("assign", ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Masking replaces only the assigned value, whereas reports cover the whole assignment.
REPORT_RULES = tuple(rule._replace(whole_match=True) for rule in RULES)
RANDOM_KIND = "random"
TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
# Exclude short email local parts, which often look random. URL passwords do not match: no whitespace precedes them.
EMAIL_PATTERN = r"(?<!\S)[\w.+-]{1,15}@[\w-]+\.[A-Za-z]"
# Exclude short names on the left of an assignment, even if they look nothing like the corpus vocabulary.
SETTING_NAME_PATTERN = r"""(?=[A-Za-z_-]{1,15}["']?\x20*[:=]\x20*["']?\w)(?:[A-Z]?[a-z_-]+|[A-Z_-]+)["'\x20:=]"""

# Markov states: 0 is the start of a token or any unlisted character; these characters are numbered from 1.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
NUM_STATES = len(ALPHABET) + 1

KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
SAMPLE_KEY_LENGTH = 20

# The target false positive rate on ordinary tokens, and the lowest rate that the holdout set can measure.
FALSE_POSITIVE_RATE = 1e-6
MIN_MEASURABLE_RATE = 1e-3


@dataclass(frozen=True)
class RandomnessModel:
    """Token randomness model, where `log_ratios[a * NUM_STATES + b]` is log P_random(b | a) - log P_ordinary(b | a)."""

    log_ratios: tuple[float, ...]
    min_length: int = 8
    min_log_ratio: float = -math.log(FALSE_POSITIVE_RATE)

    @classmethod
    def train(cls, samples: DataFrame, smoothing: float = 0.1) -> "RandomnessModel":
        """Train on rows of `token` and boolean `is_random`, ignoring rows where either is null.

        Each Markov model is mixed with a uniform distribution at weight `smoothing`, which bounds the effect
        of a single unseen transition. With no samples, the two models are identical and detect nothing.

        The threshold is calibrated on the ordinary tokens of a 20% holdout set. It starts at the log ratio
        exceeded by `MIN_MEASURABLE_RATE` of them and is extrapolated to `FALSE_POSITIVE_RATE`, assuming
        that each additional nat divides the rate by e.
        """
        samples = materialize(samples.select("token", "is_random").dropna())
        is_holdout = pmod(xxhash64("token"), lit(5)) == 0
        ratio = cls._fit(samples.where(~is_holdout), smoothing).log_ratio(col("token"))
        negatives = samples.where(is_holdout & ~col("is_random")).select(
            ratio.alias("ratio")
        )
        n_negatives, quantile = negatives.agg(
            F.count("*"), percentile("ratio", 1 - MIN_MEASURABLE_RATE)
        ).first()
        model = cls._fit(samples, smoothing)
        if not n_negatives:
            return model
        tail_rate = max(MIN_MEASURABLE_RATE, 1 / n_negatives)
        return replace(
            model,
            min_log_ratio=max(quantile, 0.0)
            + math.log(tail_rate / FALSE_POSITIVE_RATE),
        )

    @classmethod
    def _fit(cls, samples: DataFrame, smoothing: float) -> "RandomnessModel":
        transitions = samples.select(
            "is_random", explode(_state_transitions(col("token"))).alias("step")
        )
        counts = {
            (is_random, step): n
            for is_random, step, n in transitions.groupBy("is_random", "step")
            .count()
            .collect()
        }

        def log_probs(is_random: bool, state: int) -> list[float]:
            state_counts = [
                counts.get((is_random, state * NUM_STATES + next_state), 0)
                + 1 / NUM_STATES
                for next_state in range(NUM_STATES)
            ]
            total = sum(state_counts)
            return [
                math.log((1 - smoothing) * count / total + smoothing / NUM_STATES)
                for count in state_counts
            ]

        rows = (
            zip(log_probs(True, state), log_probs(False, state))
            for state in range(NUM_STATES)
        )
        return cls(
            tuple(
                log_p_random - log_p_ordinary
                for row in rows
                for log_p_random, log_p_ordinary in row
            )
        )

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of the whole token; positive values indicate a random string."""
        table = split(lit(",".join(map(repr, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return aggregate(
            _state_transitions(token),
            lit(0.0),
            lambda acc, transition: acc + table[transition],
        )

    def mean_log_ratio(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per character."""
        return try_divide(self.log_ratio(token), F.length(token))


def generate_labelled_samples(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate synthetic training rows (`token`, `is_random`) from at most `max_documents` unlabelled documents.

    Ordinary identifiers are three consecutive alphabetic words joined in a common naming style.
    Random strings are hashes of the same phrase, encoded in one of `KEY_ALPHABETS`.
    """
    sample = bounded_sample(docs.select("doc_id", "text"), max_documents)
    phrases = regexp_extract_all("text", lit(r"\b[A-Za-z]+ [A-Za-z]+ [A-Za-z]+\b"), 0)
    distinct_phrases = sample.select(explode(phrases).alias("phrase")).distinct()
    phrase = col("phrase")
    bucket = pmod(F.hash("phrase"), lit(8 * 9 * 11))
    identifiers = [
        translate(phrase, " ", ""),
        translate(phrase, " ", "_"),
        translate(phrase, " ", "-"),
        translate(phrase, " ", "/"),
        translate(upper(phrase), " ", "_"),
        translate(initcap(phrase), " ", ""),
        concat(translate(phrase, " ", "_"), (bucket % 99).cast("string")),
        F.replace(phrase, lit(" "), concat((bucket % 9).cast("string"), lit("_"))),
    ]

    def generate_key(alphabet: str) -> Column:
        def char_at(position: Column) -> Column:
            return substring(
                lit(alphabet), pmod(F.hash(phrase, position), lit(len(alphabet))) + 1, 1
            )

        return concat_ws(
            "", transform(sequence(lit(1), lit(SAMPLE_KEY_LENGTH)), char_at)
        )

    keys = [generate_key(alphabet) for alphabet in KEY_ALPHABETS]
    sample_pair = [
        record(
            {
                "token": elt(bucket % len(variants) + 1, *variants),
                "is_random": variants is keys,
            }
        )
        for variants in (identifiers, keys)
    ]
    return distinct_phrases.select(inline(array(*sample_pair)))


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, rules: tuple[SecretRule, ...] = RULES
) -> DataFrame:
    """Add a `spans` array of (kind, start, end) structs, with zero-based, end-exclusive code point offsets.

    Each rule yields leftmost, non-overlapping matches. The model adds a 'random' span for each
    random-looking token that contains a letter, unless a rule already found the same span. Spans are sorted
    by start, then by rule order. Null and empty texts have no spans. Rows are scanned independently, so
    duplicate rows and null ids are kept. Other columns pass through; an existing `spans` column is replaced.
    """
    text = null_to_empty("text")
    kinds = [rule.kind for rule in rules] + [RANDOM_KIND]

    def looks_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (model.log_ratio(token) > model.min_log_ratio)

    def apply_rule(rule: SecretRule) -> Column:
        return _find_secret_spans(
            text, rule, lambda secret: F.length(secret) >= rule.min_length
        )

    def to_sort_keys(packed_spans: Column, kind: Column) -> Column:
        return transform(
            packed_spans,
            lambda span: record(
                {"start": shiftright(span, 32), "kind": kind, "at": span}
            ),
        )

    def unpack_span(sort_key: Column) -> Column:
        start = sort_key["start"].cast("int")
        end = sort_key["at"].bitwiseAND(0xFFFFFFFF).cast("int")
        return record(
            {"kind": lit(kinds)[sort_key["kind"]], "start": start, "end": end}
        )

    token_pattern = f"(?<!{TOKEN_CHAR_PATTERN})(?!{EMAIL_PATTERN}|{SETTING_NAME_PATTERN}){TOKEN_CHAR_PATTERN}{{{model.min_length},}}"
    random_spans = _find_secret_spans(
        text, SecretRule(RANDOM_KIND, token_pattern), looks_random
    )
    spans_by_kind = let(
        array(*map(apply_rule, rules)).cast("array<array<bigint>>"),
        lambda rule_spans: array_append(
            rule_spans, array_except(random_spans, flatten(rule_spans))
        ),
    )
    spans = transform(
        sort_array(flatten(transform(spans_by_kind, to_sort_keys))), unpack_span
    )
    return restore_passthrough_columns(
        alias_passthrough_columns(docs, ["text"]).withColumn(
            "spans", compute_once(spans)
        ),
        "text",
        "spans",
    )


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each contiguous range covered by `spans` with `mask`. Null text stays null."""
    # With starts and ends sorted independently, a gap exists wherever an end precedes the next start.
    gap_starts = array_prepend(sort_array(spans["end"]), 0)
    gap_ends = array_append(sort_array(spans["start"]), F.length(text))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: record({"start": start, "length": end - start}),
    )
    gaps = F.filter(
        gaps, lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == size(spans))
    )

    def extract_gaps(characters: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            repeated_start = array_repeat(gap["start"], gap["length"])
            return concat_ws(
                "",
                transform(
                    repeated_start, lambda start, offset: characters[start + offset]
                ),
            )

        return transform(gaps, extract_gap)

    return when(
        size(spans) > 0, array_join(let(split(text, ""), extract_gaps), mask)
    ).otherwise(text)


def _find_secret_spans(
    text: Column, rule: SecretRule, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of secrets that satisfy `predicate`, packed as `start << 32 | end`.

    Offsets are computed only for texts that contain at least one such secret.
    """

    def locate_spans(secrets: Column) -> Column:
        matches = regexp_extract_all(text, lit(rule.pattern), 0)
        gaps = split(text, rule.pattern)
        ends = prefix_sums(
            zip_with(
                gaps,
                matches,
                lambda gap, match: F.length(gap) + F.length(null_to_empty(match)),
            )
        )

        def get_span_length(secret: Column, span_text: Column) -> Column:
            return when(predicate(secret), F.length(span_text))

        def pack_span(length: Column, end: Column) -> Column:
            return shiftleft((end - length).cast("bigint"), 32) + end

        lengths = zip_with(
            secrets, matches if rule.whole_match else secrets, get_span_length
        )
        packed_spans = array_compact(zip_with(lengths, ends, pack_span))
        return when(exists(secrets, predicate), packed_spans).otherwise(array())

    return let(regexp_extract_all(text, lit(rule.pattern), rule.group), locate_spans)


def _state_transitions(token: Column) -> Column:
    """Return each character's transition index, `previous_state * NUM_STATES + state`."""

    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: ifnull(get(states, i - 1), lit(0)) * NUM_STATES + state,
        )

    characters = array_remove(split(token, ""), "")
    return let(
        transform(characters, lambda character: F.position(character, lit(ALPHABET))),
        encode_transitions,
    )
