"""Splitting of Markdown policy documents into overlapping chunks with heading breadcrumbs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    desc,
    expr,
    greatest,
    last,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    split,
    substring,
    when,
)

from latecast.functions.shapes import compute_once
from latecast.functions.text import null_to_empty, trimmed
from latecast.operators.ranking import first_per_key

CHUNK_SIZE = 2000
CHUNK_OVERLAP = 200
HEADING_LEVELS = (1, 2, 3)


def get_latest_snapshots(documents: DataFrame) -> DataFrame:
    """Return the most recently fetched row for each document."""
    return first_per_key(documents, ["doc_id"], [desc("fetched_at")])


def source_hash() -> Column:
    """Return the truncated SHA-256 hash of a document's `body`."""
    return substring(sha2(null_to_empty("body"), 256), 1, 16)


def chunk_documents(
    documents: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Split documents (one row each) at their headings, then split long sections into overlapping chunks.

    Each window partition holds the sections of one document, which already fit in a single row. After
    `get_latest_snapshots`, the windows need no extra shuffle.
    """
    section_texts = split(replace("body", lit("\r\n"), lit("\n")), r"\n(?=#{1,3} )")
    sections = documents.select(
        "doc_id", posexplode(section_texts).alias("section_no", "raw")
    ).select(
        "doc_id",
        "section_no",
        length(regexp_extract("raw", r"\A(#{1,3}) ", 1)).alias("level"),
        trimmed(regexp_extract("raw", r"\A#{1,3} ([^\n]*)", 1)).alias("title"),
        compute_once(trimmed("raw")).alias("section"),
    )
    stride = size - overlap
    num_chunks = greatest(ceil((length("section") - overlap) / stride), lit(1)).cast(
        "int"
    )
    running_window = (
        Window.partitionBy("doc_id")
        .orderBy("section_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Forward-fill the title at each heading level; a higher-level heading resets it.
    titles = [
        nullif(
            last(
                expr(
                    f"CASE WHEN level = {level} THEN title WHEN level < {level} THEN '' END"
                ),
                True,
            ).over(running_window),
            lit(""),
        )
        for level in HEADING_LEVELS
    ]
    annotated_sections = (
        sections.where("section != ''")
        .withColumn("n_pieces", num_chunks)
        .withColumns(
            {
                "breadcrumb": concat_ws(" > ", *titles),
                "chunks_so_far": F.sum("n_pieces").over(running_window),
            }
        )
    )
    # Extract all chunks in one regex pass; `substring` would rescan from the section's start for each chunk.
    sliding_chunks = regexp_extract_all(
        "section", lit(f"(?s)(?=(.{{1,{size}}}+)).{{1,{stride}}}+"), 1
    )
    chunks = when(col("n_pieces") == 1, array("section")).otherwise(
        F.slice(sliding_chunks, 1, col("n_pieces"))
    )
    return annotated_sections.select(
        "*", posexplode(chunks).alias("piece_no", "piece")
    ).selectExpr(
        "doc_id",
        "int(chunks_so_far - n_pieces + piece_no) AS chunk_idx",
        "breadcrumb",
        "if(breadcrumb = '', piece, concat('[', breadcrumb, ']', chr(10), piece)) AS chunk_text",
    )
