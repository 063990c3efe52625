"""From raw documents to packed training sequences: filter, deduplicate, mask secrets, mix and pack.

Each stage takes (spark, docs, sf_dir), and all but the last return the `documents` schema; extra
columns are dropped. See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from latecast.llm.corpus import read_documents
from latecast.llm.jobs import END_ID, MIX, tokenizer_file
from latecast.llm.mixing import mix_sources
from latecast.llm.near_dedup import drop_near_duplicates
from latecast.llm.packing import pack_documents
from latecast.llm.quality import apply_quality_rules
from latecast.llm.secrets import (
    RandomnessModel,
    generate_labelled_samples,
    masked,
    scan_secrets,
)
from latecast.sources.scratch import releases_scratch

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines; drop texts that are null, short, repetitive or have too little left."""
    return _recompute_n_chars(apply_quality_rules(docs.select(*COLUMNS)).where("kept"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingles, similarity threshold 0.8), keeping the smallest id per cluster."""
    return drop_near_duplicates(
        docs.select(*COLUMNS), shingle_words=5, threshold=0.8
    ).select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with '[SECRET]'; no rows are dropped."""
    scanned = scan_secrets(
        docs.select(*COLUMNS), RandomnessModel.train(generate_labelled_samples(docs))
    )
    return _recompute_n_chars(
        scanned.withColumn("text", masked(col("text"), col("spans")))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; repeated documents keep their original id."""
    return mix_sources(docs.select(*COLUMNS), **MIX).select(*COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and split it into segments of 2,048-token sequences, each reflecting the overall mix."""
    return pack_documents(docs, tokenizer_file(), END_ID)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", keep_one_of_near_copies),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


@releases_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packed segments for a directory's `documents`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = releases_scratch(stage)(spark, docs, sf_dir)
    return final_stage(spark, docs, sf_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(*COLUMNS)
