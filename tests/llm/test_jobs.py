"""Tests for the jobs on sample, edge-case and empty tables."""

import re
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer
from latecast.llm.corpus import bounded_sample
from latecast.llm.sql import load_sql
from tests.llm.corpora import documents
from tests.support import read_input_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def texts(medium_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_input_rows(medium_dir, "documents")
    }


def as_tuples(rows: list[dict]) -> list[tuple]:
    return sorted(tuple(row.values()) for row in rows)


def test_sample_size_is_bounded_per_stratum(spark):
    rows = [(i, "text", "rare" if i < 3 else "common") for i in range(1000)]
    sample = to_sorted_tuples(
        bounded_sample(documents(spark, rows * 2).select("doc_id", "lang"), 10, "lang"),
        "lang",
        "doc_id",
    )
    assert [lang for lang, _ in sample] == ["common"] * 10 + ["rare"] * 3 and len(
        set(sample)
    ) == 13
