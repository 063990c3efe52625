"""Ingestion of depot order CSV files, whose header spelling and column order vary between files.

Spark's CSV reader applies one column order to all files and does not expose line numbers. The files are
therefore read as text, and each line is mapped to columns using its own file's header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnull,
    size,
    substring_index,
    transform,
    translate,
    when,
)

from latecast.functions.csv_text import parse_csv_line
from latecast.functions.numbers import finite_or_null, is_decimal
from latecast.functions.shapes import compute_once, row_hash
from latecast.functions.text import normalize_text, is_blank
from latecast.operators.cleaning import profile_missing_values
from latecast.operators.joins import lookup_join
from latecast.operators.ranking import running_totals
from latecast.session import run_concurrently
from latecast.sources.scratch import materialize
from latecast.sources.store import TableStore
from latecast.sources.tables import ORDER_COLUMNS

LINE_KEY = ["file_name", "line_no"]
ORDERS_TABLE = "orders"
QUARANTINE_TABLE = "orders_quarantine"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or all files under a directory, as `file_name`, `line_no` and `line`.

    Large files are read in parallel splits. Each line number is the line's position within its split plus
    the line count of the file's preceding splits.
    """
    text_df = spark.read.text(path, recursiveFileLookup=True)
    indexed_df = text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value",
    )
    indexed_df = materialize(indexed_df)
    splits_df = indexed_df.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    joined_df = lookup_join(
        indexed_df,
        running_totals(splits_df, ["file_name"], ["split"], ["lines"]),
        ["file_name", "split"],
    )
    return joined_df.selectExpr(
        "file_name",
        "int(running_lines - (last_serial - serial)) AS line_no",
        "value AS line",
    )


def parse_order_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each record, returning its `status` with typed fields if it is 'ok', or the raw `line` otherwise.

    Invalid records get the first status that applies: 'missing_column' (in the file's header), 'bad_shape'
    (field count differs from the header), 'bad_id' or 'bad_number'. Blank lines are skipped.
    """
    records_df = lines_df.where((col("line_no") > 1) & ~is_blank("line"))
    with_layout_df = lookup_join(records_df, _parse_headers(lines_df), ["file_name"])
    tokenized_df = with_layout_df.withColumn(
        "fields", compute_once(parse_csv_line(col("line")))
    )
    string_columns = {
        name: expr(f"nullif(get(fields, get(places, {index})), '')")
        for index, name in enumerate(ORDER_COLUMNS)
    }
    extracted_df = tokenized_df.withColumns(string_columns)

    bad_number_flags = [
        ~is_decimal(col(name))
        for name, dtype in ORDER_COLUMNS.items()
        if dtype == "double"
    ]
    status = (
        when(isnull("places"), "missing_column")
        .when(size("fields") != col("width"), "bad_shape")
        .when(
            isnull("delivery_id")
            | ~col("delivery_id").rlike(r"\A[0-9]{1,18}(?:\.0)?\z"),
            "bad_id",
        )
        .when(greatest(*bad_number_flags), "bad_number")
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    typed_columns = [
        when(is_valid, _cast_field(col(name), dtype)).alias(name)
        for name, dtype in ORDER_COLUMNS.items()
    ]
    raw_line = when(~is_valid, col("line")).alias("line")
    return extracted_df.withColumn("status", compute_once(status)).select(
        *LINE_KEY, "status", *typed_columns, raw_line
    )


def load_orders(store: TableStore, lines_df: DataFrame) -> DataFrame:
    """Append valid records to `orders` and invalid ones to `orders_quarantine`, and return all parsed records.

    Records are deduplicated against each table by file name, line number and content hash. Repeating or retrying
    a load is therefore idempotent, and a new file at a reused path is not mistaken for the old one.
    `orders_profile` is then refreshed with the row count and each column's type and null count.
    """
    parsed_df = materialize(parse_order_lines(lines_df))

    def append_new_records(table: str, df: DataFrame) -> None:
        if store.exists(table):
            file_names_df = parsed_df.select("file_name").distinct()
            existing_df = lookup_join(
                store.read(table), file_names_df, ["file_name"], "left_semi"
            )
            source_df, target_df = (
                side_df.withColumn("_content", row_hash(df.columns))
                for side_df in (df, existing_df)
            )
            df = source_df.join(target_df, [*LINE_KEY, "_content"], "left_anti").select(
                *df.columns
            )
        store.write(table, df, "append")

    run_concurrently(
        store.spark,
        lambda: append_new_records(
            ORDERS_TABLE, parsed_df.where("status = 'ok'").drop("status", "line")
        ),
        lambda: append_new_records(
            QUARANTINE_TABLE,
            parsed_df.where("status != 'ok'").selectExpr(
                *LINE_KEY, "status AS reason", "line"
            ),
        ),
    )
    store.write(
        "orders_profile",
        profile_missing_values(store.read(ORDERS_TABLE).drop(*LINE_KEY)),
    )
    return parsed_df


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return the field count (`width`) and order column indices (`places`) of each file with a complete header."""
    column_names = transform(
        parse_csv_line(col("line")),
        lambda field: translate(normalize_text(field), " ", "_"),
    )
    headers_df = lines_df.where("line_no = 1").select(
        "file_name", compute_once(column_names).alias("names")
    )
    indices_sql = f"transform(array{tuple(ORDER_COLUMNS)}, name -> int(array_position(names, name)) - 1)"
    layouts_df = headers_df.selectExpr(
        "file_name", "size(names) AS width", f"{indices_sql} AS places"
    )
    return layouts_df.where("array_min(places) >= 0")


def _cast_field(column: Column, dtype: str) -> Column:
    if dtype == "bigint":
        return substring_index(column, ".", 1).try_cast(dtype)
    return finite_or_null(column.try_cast(dtype)) if dtype == "double" else column
