"""Corpus table readers, and the id and passthrough column handling shared by all operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    lit,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from latecast.errors import require_columns
from latecast.operators.joins import lookup_join
from latecast.operators.ranking import first_per_key
from latecast.sources.files import Location
from latecast.sources.scratch import Sized, releases_scratch
from latecast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}
# Spark does not create file splits smaller than this, so a small table leaves cores idle.
MIN_SPLIT_BYTES = 4 << 20
PASSTHROUGH_PREFIX = "aside_"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if its files are too few and too small to use all cores."""
    docs = read_corpus(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    location = Location(spark, table_path(data_dir, "documents"))
    if len(docs.inputFiles()) < cores and location.size() < cores * MIN_SPLIT_BYTES:
        return docs.repartition(cores)
    return docs


def alias_passthrough_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Select the `required` columns and alias the rest to encoded names that cannot collide with an operator's."""
    require_columns(df, required)
    aliased = [
        _quoted_col(name).alias(PASSTHROUGH_PREFIX + name.encode().hex())
        for name in df.columns
        if name not in required
    ]
    return df.select(*required, *aliased)


def restore_passthrough_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns`, then the passthrough columns under their original names, dropping any whose name collides."""
    result_names = {name.lower() for name in df.select(*columns).columns}
    names = {
        alias: bytes.fromhex(alias.removeprefix(PASSTHROUGH_PREFIX)).decode()
        for alias in df.columns
        if alias.startswith(PASSTHROUGH_PREFIX)
    }
    restored = [
        col(alias).alias(name)
        for alias, name in names.items()
        if name.lower() not in result_names
    ]
    return df.select(*columns, *restored)


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep the first row per id, ordered by the other columns with nulls last.

    Only the ids are shuffled to detect duplicates, and only rows with duplicate ids are shuffled in full.
    """
    df = df.where(col(id_column).isNotNull())
    duplicate_ids = Sized.of(df.groupBy(id_column).count().where("count > 1"))
    if duplicate_ids.rows.isEmpty():
        return df
    unique, dupes = (
        lookup_join(df, duplicate_ids, [id_column], how, "count")
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(first_per_key(dupes, [id_column], _content_sort_keys(df)))


@releases_scratch
def bounded_sample(
    docs: DataFrame, limit: int, stratum: str | None = None
) -> DataFrame:
    """Sample up to `limit` documents per stratum by lowest id hash, deduplicated by id."""
    unit_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / float(1 << 53)
    hashed = docs.withColumns(
        {"draw": unit_hash, "stratum": xxhash64(stratum or lit(0))}
    )
    stratum_sizes = hashed.groupBy("stratum").count()
    # Oversample slightly so that the exact cutoff can be found among the candidates.
    candidates = lookup_join(
        hashed.select("stratum", "draw"), stratum_sizes, ["stratum"], "inner", "count"
    )
    candidates = candidates.where(col("draw") * col("count") <= 1.2 * limit + 100)
    cutoff = array_max(F.slice(sort_array(collect_set("draw")), 1, limit))
    with_cutoff = lookup_join(
        hashed,
        candidates.groupBy("stratum").agg(cutoff.alias("last")),
        ["stratum"],
        "inner",
    )
    return first_per_key(
        with_cutoff.where("draw <= last").select(*docs.columns),
        ["doc_id"],
        _content_sort_keys(docs),
    )


def _content_sort_keys(df: DataFrame) -> list[Column]:
    """Return sort keys for all columns. Maps and variants are not orderable, so they are cast to strings."""
    unorderable = {
        name for name, dtype in df.dtypes if "map<" in dtype or "variant" in dtype
    }
    columns = [
        _quoted_col(name).cast("string") if name in unorderable else _quoted_col(name)
        for name in df.columns
    ]
    return [column.asc_nulls_last() for column in columns]


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
