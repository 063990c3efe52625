"""Read and write a store's prediction tables, summary tables and data dictionary."""

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull
from pyspark.sql.types import StructType

from latecast.domain import DAILY, EPOCHS
from latecast.errors import MissingUpstream
from latecast.functions.shapes import row_hash
from latecast.operators.summaries import (
    merge_aggregates,
    summary_cells,
    get_summary_tables,
)
from latecast.session import (
    PLAIN_CSV_ROWS,
    map_concurrently,
    create_small_dataframe,
    run_concurrently,
)
from latecast.sources.files import Location
from latecast.sources.scratch import materialize
from latecast.sources.store import TableStore, validate_write_mode
from latecast.sources.tables import read_predictions, table_path

DICTIONARY_TABLE = "metadata_dictionary"
DICTIONARY_SCHEMA = "table_name string, column_name string, position int, data_type string, described boolean, description string"

COLUMN_DESCRIPTIONS = {
    "delivery_id": "Number of the shipment",
    "delivery_partner": "Carrier that moves the shipment",
    "package_type": "Kind of goods",
    "vehicle_type": "Vehicle of the trip",
    "delivery_mode": "Service level that was booked",
    "region": "Region of the destination",
    "weather_condition": "Weather during the trip",
    "distance_km": "Length of the trip in kilometres",
    "package_weight_kg": "Weight of the package in kilograms",
    "actual_delayed": "1 if the delivery was late, 0 if not",
    "actual_delay_hours": "Hours by which the delivery missed its promise",
    "predict_delay": "1 if the model expects a delay, 0 if not",
    "predict_severity": "Expected severity, from 0 for no delay to 3 for a long one",
    "predict_severity_label": "Expected severity in words",
    "weight_x_distance": "Weight times distance",
    "km_per_expected_hr": "Speed that the promise calls for",
    "cost_per_kg": "Cost per kilogram",
    "weather_severity": "Rank of the weather, from 0 for clear to 4 for stormy",
    "mode_urgency": "Rank of the mode, from 1 for standard to 4 for same day",
    "schedule_risk": "Weather rank times mode rank",
    "vehicle_capacity": "Rank of the vehicle, from 1 for a bike to 4 for a truck",
    "vehicle_load_strain": "Weight times distance over the vehicle's rank",
    "carrier_avg_schedule": "The carrier's mean promised speed in training",
    "carrier_avg_weight": "The carrier's mean package weight in training",
    "region_avg_distance": "The region's mean distance in training",
    "distance_category": "Distance band: short, medium or long",
    "distance_range": "Kilometres that the distance band covers",
    "total_deliveries": "Deliveries in the group",
    "delayed_count": "Deliveries in the group that were, or are expected to be, late",
    "on_time_count": "Deliveries in the group that were, or are expected to be, punctual",
    "delay_rate": "Delayed deliveries as a fraction of the group",
    "severity_short_count": "Deliveries with a short expected delay",
    "severity_medium_count": "Deliveries with a medium expected delay",
    "severity_long_count": "Deliveries with a long expected delay",
    "avg_distance_km": "Mean distance of the group",
    "avg_package_weight_kg": "Mean package weight of the group",
    "avg_schedule_risk": "Mean schedule risk of the group",
    "stat_id": "Key of an overall figure",
    "stat_name": "Name of the figure",
    "stat_value": "Value of the figure",
    "description": "What the figure means",
    "pattern_type": "The two dimensions that the pattern combines",
    "pattern_description": "The two values that the pattern combines",
    "risk_level": "Medium, high or critical, by delay rate",
}


def prediction_table_name(epoch: str) -> str:
    return f"{epoch}_delivery_delay_prediction"


def read_current_predictions(store: TableStore, data_dir: str, epoch: str) -> DataFrame:
    """Read an epoch's predictions with an `epoch` column, from the store or else from `scored_deliveries`."""
    if store.exists(prediction_table_name(epoch)):
        return store.read(prediction_table_name(epoch)).withColumn("epoch", lit(epoch))
    if not Location(store.spark, table_path(data_dir, "scored_deliveries")).exists():
        raise MissingUpstream(
            f"there are no {epoch} predictions in {store.root.path} or {data_dir}"
        )
    return read_predictions(store.spark, data_dir, epoch)


def get_current_summary_cells(
    store: TableStore, data_dir: str, epochs: Sequence[str] = EPOCHS
) -> DataFrame:
    """Return the summary cells for `read_current_predictions`, reusing persisted cells for stored epochs."""
    stored_epochs = [
        epoch for epoch in epochs if store.exists(prediction_table_name(epoch))
    ]
    cells = [refresh_summary_cells(store, epoch) for epoch in stored_epochs]
    if external_dfs := [
        read_current_predictions(store, data_dir, epoch)
        for epoch in epochs
        if epoch not in stored_epochs
    ]:
        cells.append(
            materialize(summary_cells(reduce(DataFrame.unionByName, external_dfs)))
        )
    return reduce(DataFrame.unionByName, cells)


def write_predictions(
    store: TableStore,
    epoch: str,
    rows: DataFrame,
    mode: str = "replace",
    load_id: str | None = None,
) -> DataFrame:
    """Write an epoch's prediction table, export it to CSV, and return this load's rows as stored.

    Table columns missing from appended rows, such as the alert columns, are null. Large exports are gzipped
    because uncompressed CSV would take several times the storage of the table.
    """
    name = prediction_table_name(epoch)
    load_id = load_id or uuid.uuid4().hex[:12]
    store.compressed().write(name, rows.drop("epoch"), mode, load_id)
    stored_df = store.read_load(name, load_id)
    csv_store = store.exports("csv")
    export_df, mode = (
        (stored_df, mode)
        if mode == "append" and csv_store.exists(name)
        else (store.read(name), "replace")
    )
    if export_df.count() > PLAIN_CSV_ROWS.of(store.spark):
        csv_store = csv_store.compressed()
    csv_store.write(name, export_df, mode, load_id)
    return stored_df


def refresh_summary_cells(store: TableStore, epoch: str) -> DataFrame:
    """Incrementally refresh and return the summary cells of an epoch's stored predictions.

    Cells are additive, so they are persisted with the last processed load and only newer loads are read.
    If the table has been replaced, that load is no longer part of it and the cells are fully recomputed.
    """
    source_table = prediction_table_name(epoch)
    cells_table = f"summary_cells_{epoch}"
    folders = store.folders(source_table)
    stored_cells = store.read(cells_table) if store.exists(cells_table) else None
    bookmark = stored_cells and stored_cells.select("last_load").first()
    resume_at = (
        folders.index(bookmark.last_load) + 1
        if bookmark and bookmark.last_load in folders
        else 0
    )
    if resume_at < len(folders):
        new_rows = store.spark.read.schema(store.schema(source_table)).parquet(
            *folders[resume_at:]
        )
        cells = summary_cells(new_rows.withColumn("epoch", lit(epoch)))
        if resume_at:
            cells = merge_aggregates(cells.unionByName(stored_cells.drop("last_load")))
        stored_cells = store.save(
            cells_table, cells.withColumn("last_load", lit(folders[-1]))
        )
    return stored_cells.drop("last_load")


def write_summaries(
    store: TableStore, cells: DataFrame, epochs: Sequence[str] = EPOCHS
) -> None:
    """Overwrite each epoch's twelve summary tables. Materialize `cells` first, as every table reads it."""
    store.write_all(
        {
            name: table
            for epoch in epochs
            for name, table in get_summary_tables(cells, epoch).items()
        }
    )


def write_data_dictionary(
    store: TableStore, external_schemas: Mapping[str, StructType] | None = None
) -> DataFrame:
    """Overwrite the data dictionary, covering every column in the store's other tables and `external_schemas`."""
    external_schemas = external_schemas or {}

    def describe_columns(table: str) -> list[tuple]:
        columns = enumerate(external_schemas.get(table) or store.schema(table), 1)
        return [
            (
                table,
                field.name,
                position,
                field.dataType.simpleString(),
                field.name in COLUMN_DESCRIPTIONS,
                COLUMN_DESCRIPTIONS.get(field.name, ""),
            )
            for position, field in columns
        ]

    table_entries = map_concurrently(
        store.spark,
        describe_columns,
        [
            name
            for name in (*store.names(), *external_schemas)
            if name != DICTIONARY_TABLE
        ],
    )
    return store.save(
        DICTIONARY_TABLE,
        create_small_dataframe(
            store.spark,
            [row for entries in table_entries for row in entries],
            DICTIONARY_SCHEMA,
        ),
    )


def load_daily_predictions(
    store: TableStore,
    predictions: DataFrame,
    mode: str = "replace",
    load_id: str | None = None,
) -> DataFrame:
    """Load a prediction batch, rebuild the daily summaries and data dictionary, and return the stored batch.

    Historical tables are not modified. Retries are idempotent: a batch is identified by `load_id`,
    which for appends defaults to a checksum of its rows.
    """
    validate_write_mode(mode)
    if mode == "append" and not load_id:
        load_id = compute_content_id(predictions)
    stored_df = write_predictions(store, DAILY, predictions, mode, load_id)
    write_summaries(store, refresh_summary_cells(store, DAILY), [DAILY])
    write_data_dictionary(store)
    return stored_df


def copy_tables(source: TableStore, target: TableStore, prefix: str) -> DataFrame:
    """Copy the tables whose names begin with `prefix`, and compare each copy with its source."""
    source_tables = {name: source.read(name) for name in source.names(prefix)}
    target.write_all(source_tables)

    def verify_copy(name: str) -> tuple[str, int, bool]:
        source_df = source_tables[name]
        target_df = target.read(name)
        checksums = run_concurrently(
            source.spark,
            compute_checksum(source_df).first,
            compute_checksum(target_df).first,
        )
        return (
            name,
            checksums[1].row_count,
            source_df.dtypes == target_df.dtypes and checksums[0] == checksums[1],
        )

    results = map_concurrently(source.spark, verify_copy, source_tables)
    return create_small_dataframe(
        source.spark,
        results,
        "table_name string, row_count bigint, same_as_source boolean",
    )


def compute_content_id(rows: DataFrame) -> str:
    """Return an ID derived from the row count and checksum. Collisions are very unlikely."""
    return "rows{}_{}".format(*compute_checksum(rows).first())


def compute_checksum(rows: DataFrame) -> DataFrame:
    """Return `row_count` and `row_hashes`, an order-independent sum of the row hashes."""
    hash_sum = zeroifnull(F.sum(row_hash(rows.columns).cast("decimal(20,0)")))
    return rows.agg(count("*").alias("row_count"), hash_sum.alias("row_hashes"))
