"""Quality rules: per-document text metrics and boilerplate detection by cross-document line frequency.

Uses only DataFrame operations. Counting lines shuffles just their hashes; the texts are not shuffled as
long as the list of documents with frequent lines is small enough to broadcast.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from latecast.functions.shapes import explode_variants, record
from latecast.functions.text import null_to_empty
from latecast.llm.boilerplate import with_boilerplate
from latecast.llm.corpus import alias_passthrough_columns, restore_passthrough_columns
from latecast.llm.expressions import WORD, let, word_count, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is boilerplate if it appears in more than this many of its host's documents; near-duplicates count once.
    max_line_documents: int = 5
    # A document is flagged as `depleted` if boilerplate exceeds this percentage of its words.
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from `text`, and add metrics of the original text and quality flags.

    n_words, word_chars: number of words, and their total length in code points.
    n_symbols: number of characters from `#*$%&|<>`.
    n_dup_lines: number of lines that contain a word and duplicate an earlier line.
    n_repeat_words: number of words covered by trigrams that occur more than once.
    n_removed_lines, n_removed_words: number of lines and words removed as boilerplate.
    base_failed: too short or too repetitive. depleted: mostly boilerplate. kept: neither flag is set.

    A null text stays null and, like a blank text, has no words and fails. Null hosts are grouped as one host.
    Every row is evaluated, including duplicates, and ids are not used. Other columns are passed through unless
    an output column has the same name. Empty input yields empty output.
    """
    df = with_boilerplate(
        alias_passthrough_columns(docs, ["text", host]), host, limits.max_line_documents
    )
    df = df.select(
        "*",
        explode_variants(
            [
                {
                    "words": split_words("text"),
                    "lines": split(null_to_empty("text"), "\n"),
                }
            ]
        ),
    )

    words = col("words")
    lines = col("lines")
    boilerplate_indices = col("boilerplate")
    non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD))
    removed_lines = transform(boilerplate_indices, lambda i: lines[i])
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(null_to_empty("text"), lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            non_blank_lines, lambda items: size(items) - size(array_distinct(items))
        ),
        "n_repeat_words": _repeated_words(words),
        "n_removed_lines": size(removed_lines),
        "n_removed_words": word_count(concat_ws(" ", removed_lines)),
    }
    content_indices = array_except(
        sequence(lit(0), size(lines) - 1), boilerplate_indices
    )
    clean_text = when(
        col("text").isNotNull(),
        concat_ws("\n", transform(content_indices, lambda i: lines[i])),
    )
    metrics = {name: count.cast("bigint") for name, count in counts.items()}
    df = df.select("*", explode_variants([metrics])).withColumn("text", clean_text)

    n_words = col("n_words")
    failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    mostly_boilerplate = (
        100 * col("n_removed_words") > limits.max_removed_percent * n_words
    )
    flags = {
        "base_failed": failed,
        "depleted": mostly_boilerplate,
        "kept": ~failed & ~mostly_boilerplate,
    }
    return restore_passthrough_columns(
        df.withColumns(flags), "text", host, *counts, *flags
    )


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are first sorted as integer keys, with a hash in the high 32 bits and the position in the low bits.
    Only those with matching hashes are then compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def encode_key(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return record({"window": concat_ws(" ", *get_ngram(start)), "at": start})

    keys = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), encode_key)
    candidates = _filter_adjacent_duplicates(
        sort_array(keys), lambda key: shiftright(key, 32)
    )
    repeats = _filter_adjacent_duplicates(
        sort_array(transform(candidates, decode_key)), lambda ngram: ngram["window"]
    )
    positions = transform(
        repeats, lambda ngram: sequence(ngram["at"], ngram["at"] + REPEAT_WINDOW - 1)
    )
    return when(
        size(words) > REPEAT_WINDOW, size(array_distinct(flatten(positions)))
    ).otherwise(0)


def _filter_adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    def keep_duplicates(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, i: key(item).isin(
                key(get(items, i - 1)), key(get(items, i + 1))
            ),
        )

    return let(sorted_items, keep_duplicates)
