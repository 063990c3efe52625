"""Small test corpora. All texts, including the malformed ones, are synthetic."""

from collections.abc import Iterable, Mapping
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latecast.llm.corpus import SCHEMAS
from latecast.session import create_small_dataframe

# Names of the operators' output and intermediate columns, plus some that need escaping in any query.
CONFLICTING_COLUMNS = (
    "size",
    "target",
    "copy",
    "copies",
    "KEPT",
    "score",
    "spans",
    "words",
    "lines",
    "others",
    "key",
    "count",
    "rows",
    "row",
    "component",
    "start",
    "length",
    "weight",
    "draw",
    "best",
    "clauses",
    "host_key",
    "boilerplate",
    "position",
    "n_words",
    "lang_pred",
    "segment",
    "width",
    "id",
    "_salt",
    "_hot_key",
    "_first",
    "a.b",
    "back`tick",
)


def generate_text(rng: Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(_make_word(rng.randrange(vocab_size)) for _ in range(n_words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng, 1, 10**9)
    return " ".join(words)


def _make_word(word_id: int) -> str:
    return "".join(
        ("ba", "ce", "di", "fo", "gu", "ha", "ke", "li", "mo", "nu")[int(digit)]
        for digit in str(word_id)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Één 😀 配送 x y \x00 \x1f",
    "a " * 3000,
    "x" * 200_000,
    "12 34 ?! #*$%&|<>",
    "line\r\nline\r\n\n \nline\nline",
    generate_text(Random("long"), 60_000),
]
EDGE_CASE_DOCUMENTS = [
    *[
        (i - 3, text, None if i % 3 else "en", None if i % 2 else "web", None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ],
    *[
        (100 + i, generate_text(Random(i % 25), 70), "en", f"site{i % 3}", 0)
        for i in range(30)
    ],
]


def documents(
    spark: SparkSession, rows: Iterable[tuple] | Mapping[int, str | None]
) -> DataFrame:
    """Build a multi-partition DataFrame of doc_id, text and optional lang and source, plus conflicting columns."""
    padded_rows = [
        (*row, None, None, None)[:5]
        for row in (rows.items() if isinstance(rows, Mapping) else rows)
    ]
    return with_conflicting_columns(
        create_small_dataframe(spark, padded_rows, SCHEMAS["documents"])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).select(
        "*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    )


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet. Tables that are not provided are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
